"""Tests that every job with a reference SQL query returns exactly that query's result."""

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from viewledger.jobs import discover_jobs

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}
JOBS_WITHOUT_SQL = {
    name: job for name, job in discover_jobs().items() if name not in JOBS_WITH_SQL
}


@pytest.mark.parametrize("crawl", ["small_crawl", "odd_crawl"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, crawl):
    crawl_dir = request.getfixturevalue(crawl)
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, crawl_dir),
        crawl_dir,
        get_reference_sql(JOBS_WITH_SQL[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "audience_overlap",
        "backfill_lake",
        "commenter_influence",
        "ingest_posts_per_channel",
        "lake_write_daily",
        "latest_counters",
        "load_incremental",
        "load_legacy_lake",
        "page_chain_order",
        "playlist_clusters",
        "refresh_warehouse",
        "scd2_merge",
        "stream_comment_volume",
        "stream_new_comments",
        "stream_playlist_history",
        "view_per_video",
    ],
)
def test_jobs_with_data_dependent_control_flow_handle_empty_input(
    spark, empty_crawl, name
):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, empty_crawl),
        empty_crawl,
        get_reference_sql(JOBS_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_crawl, name
):
    assert JOBS_WITHOUT_SQL[name](spark, empty_crawl).isEmpty()


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert JOBS_WITHOUT_SQL.keys() == {
        "approx_distinct_commenters",
        "approx_most_commented",
        "approx_view_quantiles",
        "comment_topics",
        "compact_table",
        "dashboard_slices",
        "forecast_video_views",
        "segment_videos",
    }
