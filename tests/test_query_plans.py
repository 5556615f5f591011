"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from viewledger.jobs import discover_jobs

REPORTS = [
    "calendar",
    "check_relationships",
    "comment_activity_daily",
    "counter_drops",
    "cross_filter_dates",
    "first_n_per_channel",
    "flatten_comment_threads",
    "join_star",
    "join_title_as_of",
    "latest_counters",
    "playlist_memberships",
    "retry_requests",
    "select_by_parent_keys",
    "snapshot_gaps",
    "title_change_effect",
    "top_videos_per_channel",
    "view_per_video_by_duration",
]


@pytest.fixture
def plan_of(spark, small_crawl, capsys):
    def explain(job_name):
        discover_jobs()[job_name](spark, small_crawl).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan_of(name))


def test_duplicates_are_dropped_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("video_daily_growth")


def test_view_per_video_by_duration_prunes_unused_columns(plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of("view_per_video_by_duration"))
    )
    assert "video_view_count" in read_schemas
    assert not re.search("title|description|like_count", read_schemas)


def test_view_per_video_pushes_down_filter_for_two_export_dates(plan_of):
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan_of("view_per_video")
    )
    (filters,) = [
        filters for filters, columns in scans if "video_view_count" in columns
    ]
    assert re.search(r"In\(export_date, \[\d{8},\d{8}\]\)", filters)


def test_date_filter_prunes_fact_partitions(spark, odd_crawl, capsys):
    discover_jobs()["fact_video_detail"](spark, odd_crawl).where(
        "d_date = '2024-12-30'"
    ).explain()
    assert re.search(r"PartitionFilters: \[[^]]*2024-12-30", capsys.readouterr().out)


def test_primary_key_check_does_not_shuffle_text_columns(plan_of):
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan_of("check_primary_key"))
    assert shuffle_inputs and "sha2" in plan_of("check_primary_key")
    assert not re.search(
        "title|description|text_display|struct", " ".join(shuffle_inputs)
    )


def test_flatten_pushes_down_endpoint_filter(plan_of):
    assert re.search(r"PushedFilters: .*In\(endpoint", plan_of("flatten_playlists"))


def test_page_items_are_parsed_once(plan_of):
    assert plan_of("flatten_comments").count("StructField(items,") == 1
