"""Tests that stream output is independent of batch boundaries, ordering, replays and restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SCHEMAS,
    assert_matches_sql,
    assert_rows,
    landed,
    page,
    get_reference_sql,
    make_comment_thread,
    parse_utc,
    write_table,
)
from viewledger.entities import PLAYLIST
from viewledger.sources.crawl import CrawlFolder
from viewledger.streaming import comments, pages, snapshots
from viewledger.streaming.runner import StreamRun

INPUTS = {
    snapshots.stream_lake_to_staging: "video_details",
    snapshots.stream_channel_growth: "channel_overview",
    snapshots.stream_playlist_history: "playlist",
    comments.stream_new_comments: "api_pages",
    comments.stream_comment_volume: "video_comments",
    pages.stream_pages_to_lake: "api_pages",
}


def drain_and_stop(run, stream, apply, drain=StreamRun.drain):
    """Fail after the first micro-batch is written but before it is committed to the checkpoint."""

    def apply_and_fail(batch_df, batch_id):
        apply(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    drain(run, stream, apply_and_fail)


@pytest.mark.parametrize("job", INPUTS)
def test_restarted_stream_with_out_of_order_rows_matches_batch_result(
    spark, odd_crawl, tmp_path, warehouse, job
):
    table_name, crawl_dir = INPUTS[job], str(tmp_path)
    for other_table in SCHEMAS.keys() - {table_name}:
        shutil.copy(f"{odd_crawl}/{other_table}.parquet", crawl_dir)
    rows = pq.read_table(f"{odd_crawl}/{table_name}.parquet").to_pylist()
    random.Random(5).shuffle(rows)

    write_table(
        f"{crawl_dir}/{table_name}.parquet/first.parquet", table_name, rows[::2]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamRun, "drain", drain_and_stop)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, crawl_dir, warehouse.root)

    write_table(
        f"{crawl_dir}/{table_name}.parquet/second.parquet", table_name, rows[1::2]
    )
    assert_matches_sql(
        job(spark, crawl_dir, warehouse.root), odd_crawl, get_reference_sql(job)
    )


def test_single_file_is_processed_once_across_multiple_batches(
    spark, odd_crawl, warehouse
):
    batch_sizes = []
    for _ in range(2):
        run = StreamRun(CrawlFolder(spark, odd_crawl), warehouse, "sizes")
        run.drain(
            run.landed(PLAYLIST),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    assert len(batch_sizes) > 1
    assert (
        sum(batch_sizes) == pq.read_metadata(f"{odd_crawl}/playlist.parquet").num_rows
    )


def test_late_snapshots_split_and_merge_title_versions(spark, tmp_path, warehouse):
    batches = [
        ({1: "A", 3: "A", 5: "B"}, [(1, "A", 4), (5, "B", None)]),
        ({2: None}, [(1, "A", 1), (2, None, 2), (3, "A", 4), (5, "B", None)]),
        ({2: "A", 4: "B"}, [(1, "A", 3), (4, "B", None)]),
    ]
    for n, (titles, expected) in enumerate(batches):
        rows = [
            landed(f"2025010{d}", playlist_id="p", playlist_title=t)
            for d, t in titles.items()
        ]
        write_table(tmp_path / f"playlist.parquet/{n}.parquet", "playlist", rows)
        history_df = snapshots.stream_playlist_history(
            spark, str(tmp_path), warehouse.root
        )
        versions_df = history_df.selectExpr(
            "day(start_date)", "playlist_title", "day(end_date)"
        )
        assert_rows(versions_df, expected)


def test_stream_started_on_empty_folder_processes_new_files(spark, tmp_path, warehouse):
    (tmp_path / "channel_overview.parquet").mkdir()
    assert_rows(
        snapshots.stream_channel_growth(spark, str(tmp_path), warehouse.root), []
    )
    rows = [landed("20250101", channel_id="c", view_count="7")]
    write_table(
        tmp_path / "channel_overview.parquet/first.parquet", "channel_overview", rows
    )
    growth_df = snapshots.stream_channel_growth(spark, str(tmp_path), warehouse.root)
    assert_rows(growth_df.select("channel_id", "view_count"), [("c", 7)])


def test_comment_stream_keeps_cutoff_and_passes_watermark_to_next_stream(
    spark, tmp_path, warehouse
):
    def ingest_page(folder, watermark_hour, page_id, hours, **settings):
        watermarks = [
            {
                "table_name": "video_comments_rows",
                "last_updated": parse_utc(f"2025-01-06T{watermark_hour}"),
            }
        ]
        write_table(
            tmp_path / folder / "load_checkpoints.parquet",
            "load_checkpoints",
            watermarks,
        )
        items = [
            make_comment_thread(hour, f"2025-01-06T{hour}:00:00Z") for hour in hours
        ]
        path = tmp_path / folder / f"api_pages.parquet/{page_id}.parquet"
        write_table(path, "api_pages", [page(page_id, "comment_threads", items)])
        crawl_dir = str(tmp_path / folder)
        stored_df = comments.stream_new_comments(
            spark, crawl_dir, warehouse.root, **settings
        )
        (next_watermark,) = warehouse.marks.current(
            [comments.NEXT_WATERMARK_NAME]
        ).values()
        return (
            sorted(row.comment_id for row in stored_df.collect()),
            next_watermark.hour,
        )

    assert ingest_page("first", "05", 1, ["04"]) == ([], 5)
    assert ingest_page("first", "09", 2, ["06", "12"]) == (["06", "12"], 12)
    assert ingest_page("second", "01", 3, ["11", "13"], name="second") == (
        ["06", "12", "13"],
        13,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (snapshots.stream_channel_growth, "dw/channel_growth"),
        (snapshots.stream_playlist_history, "staging/playlist_versions"),
    ],
)
def test_single_key_batch_rewrites_one_bucket(spark, tmp_path, warehouse, job, table):
    source_table, folders = INPUTS[job], []
    for day, ids in (("20250101", range(60)), ("20250102", [7])):
        rows = [landed(day, channel_id=str(n), playlist_id=str(n)) for n in ids]
        write_table(
            tmp_path / f"{source_table}.parquet/{day}.parquet", source_table, rows
        )
        assert job(spark, str(tmp_path), warehouse.root).count() == 60
        folders.append(set(warehouse.find(*table.split("/")).folders()))
    assert len(folders[0]) > 1 == len(folders[1] - folders[0])
