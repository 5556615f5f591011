"""Tests that compaction rewrites files without changing rows."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql
from viewledger.operators.compaction import compact
from viewledger.plans.shared_sql import to_utc, staged_columns
from viewledger.plans.staging.compaction import compact_table
from viewledger.sources.lake import LakeTable
from viewledger.sources.tables import StoredTable

DAILY_SCHEMA = "id string, export_date string"
PARTITION_CHECKSUM_SQL = f"""
SELECT export_date, count(*), count(DISTINCT landed), sum(('0x' || row_hash[:8])::BIGINT)::BIGINT
FROM (SELECT {staged_columns("video_comments")}, {to_utc("landed_at")}::DATE AS landed
      FROM video_comments)
GROUP BY export_date
"""


def test_compaction_preserves_rows_in_one_file_per_partition(
    spark, odd_crawl, warehouse
):
    _, expected_stats = run_sql(odd_crawl, PARTITION_CHECKSUM_SQL)
    for max_files_before in (2, 1):
        stats_df = compact_table(spark, odd_crawl, warehouse.root)
        assert_rows(
            stats_df.drop("files_before"), [(*stats, 1) for stats in expected_stats]
        )
        assert (
            min(max(collect_sorted_rows(stats_df.select("files_before")))[0], 2)
            == max_files_before
        )
        assert len(list(Path(warehouse.root).rglob("*.parquet"))) == len(expected_stats)


@pytest.fixture(params=["stored", "lake"])
def table(request, spark, tmp_path):
    path = str(tmp_path / "table")
    schema = StructType.fromDDL(DAILY_SCHEMA)
    if request.param == "lake":
        return LakeTable(spark, path, schema)
    return StoredTable(spark, path, schema, "export_date")


def test_rewrites_only_multi_file_partitions_and_allows_later_appends(spark, table):
    rows = []

    def append(*new_rows):
        rows.extend(new_rows)
        table.append(create_df(spark, DAILY_SCHEMA, new_rows).coalesce(1))

    append(("a", "20250101"), ("", "20250102"))
    append(("a", "20250101"), (None, "20250101"))
    assert compact(table) == ["20250101"]
    assert compact(table) == []
    append(("late", "20250101"), ("new", "20250103"))
    assert_rows(table.read(), rows)
    assert compact(table) == ["20250101"]
    assert_rows(table.read(), rows)
    assert len(table.read().inputFiles()) == 3


def test_failed_compaction_leaves_table_unchanged(spark, table):
    for _ in range(2):
        table.append(create_df(spark, DAILY_SCHEMA, [("a", "20250101")]))
    failing_df = table.read().selectExpr(
        "concat(id, raise_error('stop')) AS id", "export_date"
    )
    with pytest.raises(Exception, match="stop"):
        table.store_compacted(failing_df)
    assert_rows(table.read(), [("a", "20250101")] * 2)


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(
    spark, warehouse
):
    for _ in range(2):
        warehouse.table("staging", "log").append(
            create_df(spark, DAILY_SCHEMA, [("a", "20250101")])
        )
    table = warehouse.find("staging", "log")
    compact(table)
    table.release_own_writes()
    assert len(warehouse.superseded_folders()) == 2
    assert_rows(table.read(), [("a", "20250101")] * 2)
