"""Integration tests that run jobs in sequence against a shared warehouse, as in a deployment."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    page,
    run_sql,
    get_reference_sql,
    make_comment_thread,
    parse_utc,
    write_crawl,
)
from viewledger.entities import ENTITIES, VIDEO_COMMENTS, LoadMode
from viewledger.jobs import discover_jobs
from viewledger.plans.crawl.requests import first_n_per_channel, video_request_batches
from viewledger.plans.dashboard.cards import refresh_dashboard
from viewledger.plans.shared_sql import NEWEST_FIRST, first_row_per_key
from viewledger.plans.staging.checkpoints import checkpoint_lookup
from viewledger.plans.staging.incremental import run_incremental_load
from viewledger.plans.staging.ingest import ingest_video_comments
from viewledger.plans.star.build import build_star_schema, dim_date, read_star
from viewledger.plans.star.data_tests import DataTestError
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.pages import stream_pages_to_lake


@pytest.fixture(scope="module")
def built(spark, odd_crawl, tmp_path_factory):
    """Build a warehouse with all staging tables and a star schema that keeps every key variant."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    run_incremental_load(CrawlFolder(spark, odd_crawl), warehouse, ENTITIES)
    build_star_schema(spark, odd_crawl, warehouse.root)
    return warehouse


@pytest.mark.parametrize(
    "name",
    [
        "engagement_by_category",
        "join_star",
        "latest_counters",
        "scd2_backfill",
        "snapshot_gaps",
        "view_per_video_by_duration",
    ],
)
def test_reports_match_between_warehouse_and_crawl_folder(
    spark, odd_crawl, built, name
):
    report = discover_jobs()[name]
    assert_matches_sql(report(spark, built.root), odd_crawl, get_reference_sql(report))


@pytest.fixture(scope="module")
def kept_crawl(odd_crawl, tmp_path_factory):
    """Write a copy of `odd_crawl` deduplicated by key using the staging rules."""
    tables = {}
    for entity in ENTITIES:
        order_by = "arrival_no" if entity.mode is LoadMode.APPEND else NEWEST_FIRST
        dedup_sql = first_row_per_key(entity.name, ", ".join(entity.key), order_by)
        columns, rows = run_sql(
            odd_crawl, f"SELECT * EXCLUDE (landed_at) FROM {dedup_sql}"
        )
        tables[entity.name] = [dict(zip(columns, row)) for row in rows]
    return write_crawl(tmp_path_factory.mktemp("kept"), **tables)


@pytest.mark.parametrize(
    "name", ["check_relationships", "comment_activity_daily", "select_by_parent_keys"]
)
def test_warehouse_reports_read_only_staged_rows(spark, kept_crawl, built, name):
    report = discover_jobs()[name]
    assert_matches_sql(report(spark, built.root), kept_crawl, get_reference_sql(report))


def test_strict_build_fails_only_after_writing_all_tables(spark, odd_crawl, warehouse):
    with pytest.raises(DataTestError, match=r"dim_channel\.channel_id unique"):
        build_star_schema(spark, odd_crawl, warehouse.root, strict=True)
    results_df = warehouse.model("test_results").read()
    assert_matches_sql(results_df, odd_crawl, get_reference_sql(build_star_schema))


def test_loaded_warehouse_has_no_backlog(spark, odd_crawl, built):
    backlog_df = checkpoint_lookup(spark, odd_crawl, built.root).dropna(
        subset="last_updated"
    )
    assert_rows(
        backlog_df.select("table_name", "waiting_rows"), [(e.name, 0) for e in ENTITIES]
    )


def test_dashboard_reads_star_schema_without_rebuilding(spark, odd_crawl, built):
    fact_folders = built.model("fact_video_detail").folders()
    measures_df = refresh_dashboard(spark, built.root, built.root)
    assert_matches_sql(measures_df, odd_crawl, get_reference_sql(refresh_dashboard))
    assert built.model("fact_video_detail").folders() == fact_folders


def test_dashboard_rejects_duplicate_dimension_keys(built):
    with pytest.raises(ValueError, match="dim_channel repeats channel_id"):
        read_star(built)


def test_report_fails_when_table_was_never_loaded(spark, odd_crawl, warehouse):
    run_incremental_load(CrawlFolder(spark, odd_crawl), warehouse, [VIDEO_COMMENTS])
    with pytest.raises(FileNotFoundError, match="channel_overview"):
        dim_date(spark, warehouse.root)


def test_only_superseded_versions_are_listed_for_expiry(spark, odd_crawl, built):
    assert built.superseded_folders() == []
    original_folders = built.model("dim_date").folders()
    dim_date(spark, odd_crawl, built.root)
    assert built.superseded_folders() == original_folders
    assert Path(urlparse(original_folders[0]).path).is_dir()


def make_upload_item(video_id):
    return {
        "contentDetails": {"videoId": video_id},
        "snippet": {"playlistId": "uploads"},
    }


def playlist(playlist_id):
    return {"id": playlist_id, "snippet": {"channelId": "c"}}


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Stream synthetic API pages into a lake and return the crawl folder and warehouse."""
    threads = [
        make_comment_thread("a", "2025-01-06T12:00:00Z"),
        make_comment_thread("b", "N/A"),
        make_comment_thread(None, None),
    ]
    pages = [
        page(1, "comment_threads", threads),
        page(2, "uploads", [make_upload_item(video_id) for video_id in "zy"]),
        page(3, "uploads", [make_upload_item(video_id) for video_id in "xzw"]),
        page(4, "playlists", [playlist(playlist_id) for playlist_id in "qrp"]),
    ]
    crawl_dir = write_crawl(tmp_path_factory.mktemp("pages"), api_pages=pages)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("streamed")))
    stream_pages_to_lake(spark, crawl_dir, warehouse.root)
    return crawl_dir, warehouse


def test_load_quarantines_invalid_streamed_rows(spark, streamed):
    crawl_dir, warehouse = streamed
    assert_rows(
        ingest_video_comments(spark, crawl_dir, warehouse.root).select("comment_id"),
        [("a",)],
    )
    assert warehouse.marks.current()["video_comments_rows"] == parse_utc(
        "2025-01-06T12:00"
    )
    reasons_df = warehouse.table("quarantine", "video_comments").read().select("reason")
    assert_rows(reasons_df, [("null_key",), ("unreadable_update_time",)])

    backlog_df = checkpoint_lookup(spark, warehouse.root).filter("waiting_rows > 0")
    expected = [("all_videos_lake", 5), ("playlist_lake", 3)]
    assert_rows(backlog_df.select("table_name", "waiting_rows"), expected)


def test_lake_preserves_row_order_within_page(spark, streamed):
    _, warehouse = streamed
    batches_df = video_request_batches(spark, warehouse.root, size=3)
    assert_rows(batches_df.select("batch_no", "video_ids"), [(1, "z,y,x"), (2, "w")])
    first_n_df = first_n_per_channel(spark, warehouse.root, n=2).drop(
        "channel_id", "export_date"
    )
    assert_rows(first_n_df, [("q", 1, 1), ("r", 2, 1)])
