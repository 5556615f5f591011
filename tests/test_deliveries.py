"""Tests that results are independent of batching, arrival order and which job loads the rows."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    landed,
    page,
    read_crawl,
    get_reference_sql,
    make_comment_thread,
    parse_utc,
    write_crawl,
    write_table,
)
from viewledger.entities import ENTITIES, ENTITY_BY_NAME, VIDEO_COMMENTS
from viewledger.jobs import discover_jobs
from viewledger.plans.lake.backfill import backfill_lake
from viewledger.plans.quality.reconciliation import vanished_videos
from viewledger.plans.refresh import refresh_warehouse
from viewledger.plans.staging.ingest import ingest_all_videos, ingest_video_details
from viewledger.plans.staging.posts import ingest_posts_per_channel
from viewledger.streaming.snapshots import stream_lake_to_staging


@pytest.fixture(scope="module")
def first_delivery(odd_crawl, tmp_path_factory):
    """Copy the edge-case crawl, keeping all API pages but only lake rows landed before 2024-12-30."""
    tables = read_crawl(odd_crawl)
    for name in ENTITY_BY_NAME:
        tables[name] = [
            row for row in tables[name] if row["landed_at"] < parse_utc("2024-12-30")
        ]
    return write_crawl(tmp_path_factory.mktemp("first"), **tables)


def test_incremental_load_matches_full_load(
    spark, first_delivery, odd_crawl, warehouse
):
    refresh_warehouse(spark, first_delivery, warehouse.root)
    report_df = refresh_warehouse(spark, odd_crawl, warehouse.root)
    assert_matches_sql(report_df, odd_crawl, get_reference_sql(refresh_warehouse))
    for entity in ENTITIES:
        job = (
            discover_jobs().get(f"ingest_{entity.name}")
            or discover_jobs()["ingest_playlists"]
        )
        assert_matches_sql(warehouse.staged(entity), odd_crawl, get_reference_sql(job))


def test_backfill_accepts_late_arriving_crawls(
    spark, first_delivery, odd_crawl, warehouse
):
    backfill_lake(spark, first_delivery, warehouse.root)
    summary_df = backfill_lake(spark, odd_crawl, warehouse.root)
    assert_matches_sql(summary_df, odd_crawl, get_reference_sql(backfill_lake))


def test_lake_reports_include_both_sources_after_backfill(
    spark, tmp_path, warehouse, caplog
):
    upload_item = {
        "contentDetails": {"videoId": "stays"},
        "snippet": {"playlistId": "p"},
    }
    crawl = write_crawl(
        tmp_path / "crawl",
        all_videos=[
            landed("20250101", video_id=id, playlist_id="p") for id in ("stays", "goes")
        ],
        api_pages=[page(1, "uploads", [upload_item], "2025-01-06T01:00")],
    )
    ingest_all_videos(spark, crawl, warehouse.root)
    vanished_videos(spark, warehouse.root)
    assert "run backfill_lake" in caplog.text

    backfill_lake(spark, crawl, warehouse.root)
    assert warehouse.awaiting_backfill() == []
    expected_row = ("goes", "p", None, date(2025, 1, 1), date(2025, 1, 6), 1)
    assert_rows(vanished_videos(spark, warehouse.root), [expected_row])


def test_batch_load_between_stream_runs_keeps_latest_row(spark, tmp_path, warehouse):
    old_row, new_row = (
        landed("20250101", video_id="a", video_title=title) for title in ("old", "new")
    )

    def stream_row(row):
        path = tmp_path / f"stream/video_details.parquet/{row['video_title']}.parquet"
        write_table(path, "video_details", [row])
        return stream_lake_to_staging(spark, str(tmp_path / "stream"), warehouse.root)

    stream_row(new_row)
    batch_crawl = write_crawl(
        tmp_path / "batch", video_details=[landed("20250101", video_id="b")]
    )
    ingest_video_details(spark, batch_crawl, warehouse.root)
    assert_rows(
        stream_row(old_row).select("video_id", "video_title"),
        [("a", "new"), ("b", None)],
    )


def test_ingests_historical_comments_for_newly_added_channel(
    spark, tmp_path, warehouse
):
    def make_comment(comment_id, channel_id, year):
        item = make_comment_thread(comment_id, f"{year}-01-01T00:00:00Z")
        return item | {"snippet": item["snippet"] | {"channelId": channel_id}}

    second_day_items = [
        make_comment("known", "first", 2020),
        make_comment("history", "added", 2019),
    ]
    pages = [
        page(
            1,
            "comment_threads",
            [make_comment("recent", "first", 2025)],
            "2025-01-06T01:00",
        ),
        page(2, "comment_threads", second_day_items, "2025-01-07T01:00"),
    ]
    crawl = write_crawl(tmp_path / "crawl", api_pages=pages)
    ingested_df = ingest_posts_per_channel(spark, crawl, warehouse.root)
    expected_watermarks = [
        ("recent", None, parse_utc("2025-01-01")),
        ("history", None, parse_utc("2019-01-01")),
    ]
    assert_rows(
        ingested_df.select("post_id", "old_mark", "new_mark"), expected_watermarks
    )
    for df in (warehouse.staged(VIDEO_COMMENTS), warehouse.landed(VIDEO_COMMENTS)):
        assert_rows(df.select("comment_id"), [("recent",), ("history",)])
