"""Tests that writes shuffle full rows only when correctness or file sizing requires it."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    landed,
    get_reference_sql,
    write_crawl,
    write_table,
)
from viewledger.entities import VIDEO_DETAILS
from viewledger.operators import layout, loads, ranking
from viewledger.plans.lake.backfill import backfill_lake
from viewledger.streaming.snapshots import stream_lake_to_staging

DAYS = [f"2025010{day}" for day in range(1, 7)]


def make_snapshots(video_ids, title):
    return [
        landed(day, video_id=str(n), video_title=title)
        for day in DAYS
        for n in video_ids
    ]


def record_input_row_counts(monkeypatch, target, func_name):
    """Spy on a function and return a list that collects its input row counts.

    Only calls whose input has all the video payload columns are recorded.
    """
    counts, original = [], getattr(target, func_name)

    def spy(df, *args):
        if set(VIDEO_DETAILS.payload) <= set(df.columns):
            counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(target, func_name, spy)
    return counts


@pytest.fixture
def ranked(monkeypatch):
    return record_input_row_counts(monkeypatch, ranking, "top_n")


@pytest.fixture
def rebalanced(spark, monkeypatch):
    return record_input_row_counts(monkeypatch, type(spark.range(0)), "hint")


def test_backfill_shuffles_full_rows_only_for_duplicates(
    spark, tmp_path, ranked, rebalanced, capsys
):
    rows = make_snapshots(range(50), "title")
    crawl_dir = write_crawl(tmp_path, video_details=[*rows, *rows[:3]])
    spans_df = backfill_lake(spark, crawl_dir)
    assert (sum(ranked), sum(rebalanced)) == (6, 3)
    spans_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_matches_sql(spans_df, crawl_dir, get_reference_sql(backfill_lake))


def test_write_in_place_requires_few_or_large_files(spark, monkeypatch):
    monkeypatch.setattr(layout, "FILES_PER_PARTITION", 2)
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 100)

    def can_skip_shuffle(row_count, partition_expr):
        df = spark.range(row_count, numPartitions=4).selectExpr(
            f"{partition_expr} AS export_date"
        )
        return layout.can_write_in_place(df, "export_date")

    assert (
        can_skip_shuffle(0, "id")
        and can_skip_shuffle(80, "id div 20")
        and can_skip_shuffle(1600, "id % 4")
    )
    assert not can_skip_shuffle(80, "id % 4")


def test_backfill_rebalances_by_day_to_avoid_small_files(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(layout, "FILES_PER_PARTITION", 0)
    rows = make_snapshots(range(5), "title")
    crawl_dir = write_crawl(tmp_path / "crawl", video_details=[*rows, *rows[:3]])
    spans_df = backfill_lake(spark, crawl_dir, warehouse.root)
    assert_rows(
        spans_df.select("row_id", "row_count"), [(str(n), len(DAYS)) for n in range(5)]
    )
    files = warehouse.lake(VIDEO_DETAILS).loose_files()
    assert {day: len(files[day]) for day in files} == dict.fromkeys(DAYS, 1)


@pytest.mark.parametrize(
    ("files_per_day", "gathered"), [(layout.FILES_PER_PARTITION, 3), (0, 4)]
)
def test_micro_batch_shuffles_existing_rows_only_on_key_conflict(
    spark, tmp_path, warehouse, monkeypatch, ranked, rebalanced, files_per_day, gathered
):
    monkeypatch.setattr(layout, "FILES_PER_PARTITION", files_per_day)
    joined = record_input_row_counts(monkeypatch, loads, "_against")
    late_rows = make_snapshots([0], "late")
    existing_rows = make_snapshots(range(50), "stored")
    batch_rows = [
        *late_rows,
        *make_snapshots([1, 50], "outdated"),
        *make_snapshots([1, 50, 51], "new"),
    ]
    for n, rows in enumerate([existing_rows, batch_rows]):
        for counts in (ranked, joined, rebalanced):
            counts.clear()
        write_table(
            tmp_path / f"video_details.parquet/{n}.parquet", "video_details", rows
        )
        staged_df = stream_lake_to_staging(spark, str(tmp_path), warehouse.root)

    rows_per_day = [sum(counts) / len(DAYS) for counts in (ranked, joined, rebalanced)]
    assert rows_per_day == [5, 5, gathered]
    titles = dict.fromkeys(range(50), "stored") | dict.fromkeys([1, 50, 51], "new")
    expected = [(str(n), day, title) for n, title in titles.items() for day in DAYS]
    assert_rows(staged_df.select("video_id", "export_date", "video_title"), expected)
