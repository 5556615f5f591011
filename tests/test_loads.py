"""Tests for the load strategies, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    assert_rows,
    create_df,
    landed,
    collect_sorted_rows,
    parse_utc,
    write_crawl,
)
from viewledger.entities import ALL_VIDEOS, VIDEO_DETAILS
from viewledger.operators import loads, ordered
from viewledger.plans.staging.incremental import load_table
from viewledger.sources.crawl import CrawlFolder

KEY_VALUE_SCHEMA = "key string, value long"
MERGED_SCHEMA = f"{KEY_VALUE_SCHEMA}, load_action string, match_count long"


def stored(warehouse, schema, rows):
    table = warehouse.table("staging", "table", StructType.fromDDL(schema))
    table.replace(create_df(warehouse.spark, schema, rows))
    return table


def test_upsert_replaces_whole_rows_and_deletes_nothing(spark, warehouse):
    table = stored(warehouse, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("d", 1)])
    for _ in range(2):
        loads.upsert(
            table,
            create_df(spark, KEY_VALUE_SCHEMA, [("b", 3), ("B", 1), ("d", None)]),
            ["key"],
        )
        assert_rows(table.read(), [("a", 1), ("b", 3), ("B", 1), ("d", None)])


def test_merge_reports_conflicts_and_inserts_every_unmatched_row(spark, warehouse):
    table = stored(warehouse, MERGED_SCHEMA, [(key, 1, "inserted", 0) for key in "abc"])
    batch_df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("b", 2), ("c", 2), ("c", 3), ("d", 4), ("d", 5), (None, 6)],
    )
    rows_before = collect_sorted_rows(table.read())
    with pytest.raises(loads.CardinalityError, match="'key': 'c'"):
        loads.merge(table, batch_df, ["key"], strict=True)
    assert_rows(table.read(), rows_before)

    loads.merge(table, batch_df, ["key"])
    existing = [("a", 1, "kept", 0), ("b", 2, "updated", 1), ("c", 1, "conflict", 2)]
    inserted = [
        ("d", 4, "inserted", 0),
        ("d", 5, "inserted", 0),
        (None, 6, "inserted", 0),
    ]
    assert_rows(table.read(), existing + inserted)


def test_single_key_conflict_rejects_entire_file(spark, warehouse):
    schema = "key string, file string, arrival long"
    table = stored(warehouse, schema, [("a", "old", 0)])
    batch = [("b", "edit", 1), ("a", "edit", 2), ("c", "clean", 3), ("b", "repeat", 4)]
    file_report_df = loads.append_whole_files(
        table, create_df(spark, schema, batch), "key", ["file"], "arrival"
    )
    assert_rows(
        file_report_df,
        [("edit", 2, 1, "a"), ("clean", 1, 0, None), ("repeat", 1, 1, "b")],
    )
    assert_rows(table.read(), [("a", "old", 0), ("c", "clean", 3)])


@pytest.mark.parametrize("block_rows", [2, 1000], ids=["many blocks", "one block"])
def test_merge_history_tracks_reverts_and_same_day_changes_and_ignores_replays(
    spark, warehouse, monkeypatch, block_rows
):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", block_rows)
    table = warehouse.table("staging", "history")
    changes = [("A", 1), ("A", 2), ("B", 5), (None, 5), ("A", 9)]
    rows = [
        ("k", value, n, date(2025, 1, day)) for n, (value, day) in enumerate(changes)
    ]
    for batch in (rows[:3], rows[3:], rows[1:]):
        schema = "key string, value string, n int, start_date date"
        loads.merge_history(
            table, create_df(spark, schema, batch), ["key"], ["value"], ["n"]
        )
    history_df = table.read().selectExpr(
        "version_no", "value", "day(start_date)", "day(end_date)", "is_active"
    )
    closed_versions = [
        (1, "A", 1, 4, False),
        (2, "B", 5, 5, False),
        (3, None, 5, 8, False),
    ]
    assert_rows(history_df, [*closed_versions, (4, "A", 9, None, True)])


def test_snapshot_load_does_not_rewrite_other_date_partitions(
    spark, tmp_path, warehouse
):
    rows = [
        landed(day, video_id=video_id)
        for day in ("20250101", "20250102")
        for video_id in "ab"
    ]
    late_row = landed(
        "20250101", video_id="a", video_title="late", landed_at=parse_utc("2025-01-04")
    )
    table = warehouse.staging(VIDEO_DETAILS)
    partition_dirs = []
    for run, input_rows in enumerate((rows, [*rows, late_row])):
        crawl = CrawlFolder(
            spark, write_crawl(tmp_path / str(run), video_details=input_rows)
        )
        load_table(crawl, warehouse, "video_details", ["video_id"], "snapshot")
        partition_dirs.append(table.folders(["20250102"]))
    assert partition_dirs[0] == partition_dirs[1]
    first_day_df = table.read(["20250101"]).select("video_id", "video_title")
    assert_rows(first_day_df, [("a", "late"), ("b", None)])


@pytest.fixture
def retitled(spark, tmp_path):
    rows = [
        landed("20250101", video_id="a", video_title="old"),
        landed("20250103", video_id="a", video_title="new"),
        landed("20250103", video_id=None, video_title="hidden"),
    ]
    return CrawlFolder(spark, write_crawl(tmp_path / "crawl", all_videos=rows))


@pytest.mark.parametrize(
    ("mode", "titles"),
    [("append", ["old"]), ("overwrite", ["new"]), ("snapshot", ["old", "new"])],
)
def test_load_table_applies_mode_and_quarantines_null_keys(
    retitled, warehouse, mode, titles
):
    batch = load_table(retitled, warehouse, "all_videos", ["video_id"], mode)
    assert (batch.row_count, batch.rejected_count) == (3, 1)
    assert_rows(
        warehouse.staging(batch.entity).read().select("video_title"), zip(titles)
    )
    rejected_df = warehouse.table("quarantine", batch.entity.staging_name).read()
    assert_rows(rejected_df.select("reason"), [("null_key",)])


def test_history_mode_versions_the_payload(retitled, warehouse):
    batch = load_table(retitled, warehouse, "all_videos", ["video_id"], "history")
    versions_df = (
        warehouse.staging(batch.entity).read().select("video_title", "end_date")
    )
    assert_rows(versions_df, [("old", date(2025, 1, 2)), ("new", None)])


def test_non_default_mode_does_not_affect_default_table_or_watermark(
    retitled, warehouse
):
    for expected_row_count in (3, 0):
        for mode in ("snapshot", "overwrite"):
            batch = load_table(retitled, warehouse, "all_videos", ["video_id"], mode)
            assert batch.row_count == expected_row_count
    assert_rows(warehouse.staging(ALL_VIDEOS).read().select("video_title"), [("new",)])


def test_unknown_mode_or_key_raises_without_advancing_watermark(retitled, warehouse):
    with pytest.raises(ValueError, match="upsert"):
        load_table(retitled, warehouse, "all_videos", ["video_id"], "upsert")
    with pytest.raises(ValueError, match="clip_id"):
        load_table(retitled, warehouse, "all_videos", ["clip_id"], "append")
    assert warehouse.marks.current() == {}


def test_ordered_append_rewrites_only_partitions_receiving_earlier_rows(
    spark, warehouse
):
    schema = "key string, sighting int, day string"
    table = warehouse.table("staging", "table", StructType.fromDDL(schema), "day")
    first_batch = [("a", 5, "01"), ("b", 5, "02")]
    second_batch = [("a", 9, "01"), ("b", 1, "02"), ("c", 7, "01")]
    for batch in (first_batch, second_batch, second_batch):
        loads.append_in_order(
            table, create_df(spark, schema, batch), ["key"], "sighting"
        )
    assert_rows(table.read(), [("a", 5, "01"), ("b", 1, "02"), ("c", 7, "01")])
    assert [folder[-6:] for folder in table.superseded_folders()] == ["day=02"]


def test_merge_history_rewrites_only_affected_buckets(spark, warehouse):
    table = warehouse.bucketed("staging", "history", ["key"])
    for day, keys in ((1, range(60)), (2, [7])):
        rows = [(str(key), day, day, date(2025, 1, day)) for key in keys]
        changes_df = create_df(
            spark, "key string, value int, n int, start_date date", rows
        )
        loads.merge_history(table, changes_df, ["key"], ["value"], ["n"])
    assert len(table.superseded_folders()) == 1
    assert_rows(table.read().groupBy("is_active").count(), [(True, 60), (False, 1)])
