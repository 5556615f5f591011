"""Tests that rerunning a job after success or failure neither loses nor duplicates data."""

from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.support import (
    assert_matches_sql,
    assert_rows,
    page,
    read_crawl,
    collect_sorted_rows,
    get_reference_sql,
    make_comment_thread,
    parse_utc,
    write_crawl,
)
from viewledger.entities import ALL_VIDEOS, VIDEO_COMMENTS, VIDEO_REPLIES
from viewledger.plans.crawl.requests import video_request_batches
from viewledger.plans.lake.backfill import backfill_lake
from viewledger.plans.lake.quarantine import page_quarantine
from viewledger.plans.refresh import refresh_warehouse
from viewledger.plans.staging import checkpoints, histories, incremental, ingest
from viewledger.plans.staging.batches import Batch
from viewledger.plans.staging.legacy import load_legacy_lake
from viewledger.plans.staging.posts import ingest_posts_per_channel
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.lake import LakeTable
from viewledger.sources.marks import WatermarkTable
from viewledger.sources.tables import StoredTable


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure."""


def stop(*_):
    raise SimulatedClusterFailure


@pytest.mark.parametrize(
    ("owner", "step", "failure"),
    [
        (LakeTable, "append", stop),
        (StoredTable, "_write", stop),
        (WatermarkTable, "advance", stop),
        # Latest possible failure point: all tables are written, but no watermark has advanced.
        (Batch, "file_mark", stop),
    ],
    ids=["lake", "table", "landing note", "marks"],
)
@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (ingest.ingest_all_videos, ALL_VIDEOS),
        (ingest.ingest_video_comments, VIDEO_COMMENTS),
    ],
)
def test_ingest_resumes_after_failure(
    spark, odd_crawl, warehouse, job, entity, owner, step, failure
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedClusterFailure):
        patch.setattr(owner, step, failure)
        job(spark, odd_crawl, warehouse.root)
    assert warehouse.checkpoints().isEmpty()

    assert_matches_sql(
        job(spark, odd_crawl, warehouse.root), odd_crawl, get_reference_sql(job)
    )
    quarantine_table = warehouse.table("quarantine", entity.name)
    for table in (warehouse.lake(entity), page_quarantine(warehouse), quarantine_table):
        rows = collect_sorted_rows(table.read().drop("landed_at"))
        assert len(rows) == len(set(rows)) > 0


@pytest.mark.parametrize("job", [video_request_batches])
def test_task_retries_do_not_change_results(spark, odd_crawl, monkeypatch, job):
    @udf("boolean")
    def fail_on_first_attempt(arrival_no):
        if TaskContext.get().attemptNumber() == 0 and arrival_no % 7 == 0:
            raise OSError("lost on purpose")
        return True

    original_landed = CrawlFolder.landed
    monkeypatch.setattr(
        CrawlFolder,
        "landed",
        lambda *args: original_landed(*args).filter(
            fail_on_first_attempt("arrival_no")
        ),
    )
    assert_matches_sql(job(spark, odd_crawl), odd_crawl, get_reference_sql(job))


def test_daily_refresh_is_idempotent(spark, odd_crawl, warehouse):
    first_run_rows = collect_sorted_rows(
        refresh_warehouse(spark, odd_crawl, warehouse.root)
    )
    watermarks = collect_sorted_rows(warehouse.checkpoints())
    files_before = set(Path(warehouse.root).rglob("*.parquet"))

    assert_rows(refresh_warehouse(spark, odd_crawl, warehouse.root), first_run_rows)
    assert_rows(warehouse.checkpoints(), watermarks)
    new_files = set(Path(warehouse.root).rglob("*.parquet")) - files_before
    assert {file.relative_to(warehouse.root).parts[0] for file in new_files} == {"dw"}
    assert spark.sql("SELECT * FROM analytics.test_results").count() == 10
    for name in ("dim_video", "fact_video_detail"):
        assert_rows(
            spark.table(f"analytics.{name}"),
            collect_sorted_rows(warehouse.model(name).read()),
        )


def test_later_crawl_on_same_day_appends_deltas(spark, tmp_path, warehouse):
    noon = "2025-01-06T12:00:00Z"
    evening = "2025-01-06T18:00:00Z"
    crawls = [
        [make_comment_thread("a", noon)],
        [make_comment_thread("on the mark", noon), make_comment_thread("a", evening)],
    ]
    for n, items in enumerate(crawls):
        crawl = write_crawl(
            tmp_path / str(n), api_pages=[page(n, "comment_threads", items)]
        )
        staged_df = ingest.ingest_video_comments(spark, crawl, warehouse.root)
    for df in (staged_df, warehouse.lake(VIDEO_COMMENTS).read()):
        assert_rows(df.select(*VIDEO_COMMENTS.key), [("a", noon), ("a", evening)])
    assert warehouse.marks.current()["video_comments_rows"] == parse_utc(
        "2025-01-06T18:00"
    )


def test_daily_run_does_not_read_earlier_lake_partitions(spark, tmp_path, warehouse):
    for day in (6, 7):
        # Corrupt the earlier day's files so that any job that reads them fails.
        for file in Path(warehouse.root).glob("lake/**/*.parquet"):
            file.write_bytes(b"not Parquet")
        fetched_at = f"2025-01-0{day}T12:00:00"
        pages = [
            page(
                day,
                "comment_threads",
                [make_comment_thread(str(day), f"{fetched_at}Z")],
                fetched_at,
            )
        ]
        crawl = write_crawl(tmp_path / str(day), api_pages=pages)
        staged_df = ingest.ingest_video_comments(spark, crawl, warehouse.root)
    assert_rows(staged_df.select("comment_id"), [("6",), ("7",)])


def test_incremental_load_rerun_reads_no_rows(spark, odd_crawl, warehouse):
    first_run_df = incremental.load_incremental(spark, odd_crawl, warehouse.root)
    expected = collect_sorted_rows(
        first_run_df.selectExpr("table_name", "new_mark", "rows_after", "0")
    )
    second_run_df = incremental.load_incremental(spark, odd_crawl, warehouse.root)
    assert_rows(
        second_run_df.select("table_name", "old_mark", "rows_after", "rows_read"),
        expected,
    )


def test_checkpoint_advance_is_idempotent(spark, odd_crawl, warehouse):
    first_run_df = checkpoints.checkpoint_advance(spark, odd_crawl, warehouse.root)
    expected = collect_sorted_rows(
        first_run_df.selectExpr(
            "table_name", "last_updated AS old", "last_updated", "0"
        )
    )
    assert_rows(
        checkpoints.checkpoint_advance(spark, odd_crawl, warehouse.root), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        histories.scd2_merge,
    ],
)
def test_batch_load_is_idempotent(spark, odd_crawl, warehouse, job):
    first_run_rows = collect_sorted_rows(
        job(spark, odd_crawl, warehouse.root).drop("load_action")
    )
    assert_rows(
        job(spark, odd_crawl, warehouse.root).drop("load_action"), first_run_rows
    )


@pytest.fixture(scope="module")
def lagging_crawl(odd_crawl, tmp_path_factory):
    """Return `odd_crawl` without recent comments and replies, so API pages add new rows to both."""
    tables = read_crawl(odd_crawl)
    for entity in (VIDEO_COMMENTS, VIDEO_REPLIES):
        posts = tables[entity.name]
        tables[entity.name] = [
            row for row in posts if row[entity.updated_at] < "2024-12-30"
        ]
    return write_crawl(tmp_path_factory.mktemp("lagging"), **tables)


@pytest.mark.parametrize(
    ("job", "table", "writes_before"),
    [
        (ingest_posts_per_channel, "control/video_comments_marks", 1),
        (load_legacy_lake, "control/marks", 1),
        (backfill_lake, "control/landings", 1),
    ],
)
def test_multi_batch_job_resumes_after_failure(
    spark, lagging_crawl, warehouse, job, table, writes_before
):
    original_write = StoredTable._write
    write_counter = count()

    def write_or_fail(self, *args):
        if self.path.endswith(table) and next(write_counter) == writes_before:
            raise SimulatedClusterFailure
        original_write(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedClusterFailure):
        patch.setattr(StoredTable, "_write", write_or_fail)
        job(spark, lagging_crawl, warehouse.root)
    assert_matches_sql(
        job(spark, lagging_crawl, warehouse.root), lagging_crawl, get_reference_sql(job)
    )
