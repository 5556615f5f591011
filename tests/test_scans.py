"""Tests that jobs avoid redundant scans of their inputs and stored tables."""

import re
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    landed,
    page,
    collect_sorted_rows,
    make_comment_thread,
    parse_utc,
    write_crawl,
    write_table,
)
from viewledger.entities import PLAYLIST, VIDEO_COMMENTS, VIDEO_DETAILS
from viewledger.operators import layout
from viewledger.plans.lake import landing
from viewledger.plans.lake.backfill import backfill_lake
from viewledger.plans.lake.quarantine import page_quarantine, row_quarantine
from viewledger.plans.staging.ingest import ingest
from viewledger.sources.crawl import CrawlFolder

DAYS = [f"2025010{day}" for day in range(1, 7)]


@pytest.fixture
def scans_of(spark):
    """Yield a helper that runs a step and returns a lookup of scan row counts by description regex."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    def iter_scan_metrics(execution_id):
        pairs = as_java(status_store.executionMetrics(execution_id).toSeq())
        metric_values = {pair._1(): pair._2() for pair in pairs}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(("Scan parquet", "InMemoryTableScan")):
                for metric in as_java(node.metrics()):
                    if metric.name() == "number of output rows":
                        row_count = metric_values.get(metric.accumulatorId(), "0")
                        yield metric.accumulatorId(), (
                            node.desc(),
                            int(row_count.replace(",", "")),
                        )

    def capture_scans(step, *args):
        previous_ids = get_execution_ids()
        step(*args)
        scan_metrics = dict(
            scan
            for execution_id in get_execution_ids() - previous_ids
            for scan in iter_scan_metrics(execution_id)
        )
        return lambda pattern: [
            n
            for description, n in scan_metrics.values()
            if n and re.search(pattern, description)
        ]

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield capture_scans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def deliver(spark, tmp_path_factory, warehouse):
    def land(*pages):
        crawl = CrawlFolder(
            spark, write_crawl(tmp_path_factory.mktemp("pages"), api_pages=pages)
        )
        landing.land_pages(
            warehouse, crawl.pages(), [PLAYLIST, VIDEO_DETAILS], marks={}
        )

    return land


def videos(page_id, *video_ids):
    return page(page_id, "videos", [{"id": video_id} for video_id in video_ids])


def test_duplicate_pages_are_detected_once_for_all_tables(warehouse, deliver, scans_of):
    deliver(videos(1, "a", "b"), videos(3, "c"))
    scans = scans_of(
        deliver, videos(1, "a", "b"), videos(2, "d"), *[videos(4, "e")] * 2
    )
    assert len(scans("lake/video_details")) == 2
    assert 0 < len(scans("InMemoryTableScan.*items.*videos")) <= 3
    assert not scans("/step-.*video_title")
    assert_rows(warehouse.landed(VIDEO_DETAILS).select("video_id"), list("abcde"))


def test_landing_newer_pages_reads_no_existing_lake_rows(warehouse, deliver, scans_of):
    deliver(videos(1, "a"), videos(2, "b"))
    scans = scans_of(deliver, videos(3, "c"), *[videos(4, "d")] * 2)
    assert scans("InMemoryTableScan") and not scans("lake/video_details")
    assert_rows(warehouse.landed(VIDEO_DETAILS).select("video_id"), list("abcd"))


def test_redelivered_page_appends_only_missing_rows(warehouse, deliver):
    def get_lake_state():
        return collect_sorted_rows(warehouse.landings.table.read()), set(
            Path(warehouse.root).glob("lake/**/*")
        )

    deliver()
    # The truncated response body is synthetic.
    deliver(
        videos(1, "a"), page(2, "videos", '{"items": ['), *[videos(None, "no page")] * 2
    )
    deliver(videos(1, "a", None), videos(2, "b"))
    state_before = get_lake_state()
    deliver(videos(1, "a", None), videos(2, "b"), videos(3))
    assert get_lake_state() == state_before
    landed_df = warehouse.landed(VIDEO_DETAILS).select("arrival_no", "video_id")
    assert_rows(landed_df, [(1, "a"), (1, None), (2, "b"), (None, "no page")])
    assert_rows(page_quarantine(warehouse).read().select("page_id"), [(2,)])


def test_ingest_stages_both_sources_without_scanning_staging_tables(
    spark, tmp_path, warehouse, scans_of
):
    noon = "2025-01-01T12:00:00Z"
    snapshots = [landed(day, video_id="a", video_title="earlier") for day in DAYS]
    crawl = write_crawl(
        tmp_path / "crawl",
        video_details=[*snapshots, snapshots[0]],
        playlist=[
            landed("20250109", playlist_id=playlist_id)
            for playlist_id in ("p", "q", None)
        ],
        video_comments=[landed("20250109", comment_id="c", comment_updated_at=noon)]
        * 2,
        api_pages=[
            videos(1, "a", None),
            page(2, "playlists", [{"id": "p"}, {}]),
            page(
                3,
                "comment_threads",
                [
                    make_comment_thread("c", noon),
                    make_comment_thread("d", noon),
                    make_comment_thread("e", None),
                ],
            ),
        ],
    )
    entities = [VIDEO_DETAILS, PLAYLIST, VIDEO_COMMENTS]
    scans = scans_of(ingest, CrawlFolder(spark, crawl), warehouse, entities)
    assert not scans("analytics/staging/")
    assert len(scans("video_details.parquet")) == 4

    expected_by_entity = {
        VIDEO_DETAILS: [*[("a", False)] * 5, ("a", True)],
        PLAYLIST: [("p", True), ("q", False)],
        VIDEO_COMMENTS: [("c", False), ("d", True)],
    }
    for entity, expected in expected_by_entity.items():
        staged_df = warehouse.staging(entity).read()
        assert_rows(staged_df.select(entity.id, "arrival.from_page"), expected)
    assert [
        row_quarantine(warehouse, entity).read().count() for entity in entities
    ] == [1, 2, 1]


@pytest.mark.parametrize(("files_allowed", "files_written"), [(2, 2), (1, 1)])
def test_backfill_reuses_date_discovery_scan_to_choose_file_layout(
    spark, tmp_path, warehouse, scans_of, monkeypatch, files_allowed, files_written
):
    monkeypatch.setattr(layout, "FILES_PER_PARTITION", files_allowed)
    for name in ("api_pages", "playlist"):
        write_table(tmp_path / f"{name}.parquet", name, [])
    duplicates = [landed("20250107", video_id="a")] * 2
    for n, video_id in enumerate(["a", None]):
        rows = [landed(day, video_id=video_id) for day in DAYS]
        write_table(
            tmp_path / f"video_details.parquet/{n}.parquet",
            "video_details",
            rows + duplicates,
        )

    scans = scans_of(backfill_lake, spark, str(tmp_path), warehouse.root)
    assert len(scans("video_details.parquet")) == 4
    lake = warehouse.lake(VIDEO_DETAILS)
    assert {len(lake.loose_files()[day]) for day in DAYS} == {files_written}
    assert_rows(lake.read().groupBy("video_id").count(), [("a", 7), (None, 6)])
    assert warehouse.backfills.current() == {"video_details": parse_utc("2025-01-07")}
