"""Land full extracts, where a rerun overwrites the earlier run of the same day.

An *extract* is the full output of one crawl of one owner, such as a channel: the rows that share
the same owner, `export_date` and `landed_at`.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, row_number

from viewledger.entities import ALL_VIDEOS
from viewledger.functions.dates import date_key_parts
from viewledger.operators.joins import find_hot_keys, salted_join
from viewledger.plans.lake.landing import find_missing_rows
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.lake import LakeTable, collect_distinct_days
from viewledger.sources.scratch import materialize
from viewledger.sources.warehouse import Warehouse


class _RankedExtracts:
    """The extracts in a DataFrame, ranked within each owner and day. Assumes few crawls per day.

    `row_id` is a column that varies within an extract and is used to salt large extracts.
    """

    def __init__(
        self, rows: DataFrame, owner: str, order_by: Column, row_id: str
    ) -> None:
        self.key = [owner, "export_date", "landed_at"]
        self.row_id = row_id
        rank = row_number().over(
            Window.partitionBy(owner, "export_date").orderBy(order_by)
        )
        self.sizes = materialize(
            rows.groupBy(*self.key).count().withColumn("rank", rank)
        )
        # Reruns are rare, so lower-ranked extracts are far cheaper to join than top-ranked ones.
        self.trailing = self.sizes.filter(col("rank") > 1)

    def leading_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the top-ranked extract for each owner and day."""
        return rows if self.trailing.isEmpty() else self._match(rows, "left_anti")

    def trailing_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of all lower-ranked extracts."""
        return self._match(rows, "left_semi")

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = find_hot_keys(self.sizes, self.key, counted_in="count")
        return salted_join(
            rows, self.trailing, self.key, how, spread_by=[self.row_id], hot=hot_keys
        )


def land_extracts(
    lake: LakeTable, rows: DataFrame, owner: str, days: Collection[str] | None = None
) -> None:
    """Land full extracts, keeping only the latest one, in full, for each `owner` and day.

    Owners share a day's files, since partitioning by owner would create millions of small files.
    The date partitions affected by `rows` are therefore rewritten, including other owners' rows.
    Pass those `days`, if known, to avoid a scan.
    """
    days = collect_distinct_days(rows) if days is None else days
    if days:
        existing_df = lake.read(days)
        incoming_df = rows.select(lake.schema.names)
        latest_first = _RankedExtracts(
            existing_df.unionByName(incoming_df), owner, desc("landed_at"), "arrival_no"
        )
        new_df = latest_first.leading_rows(find_missing_rows(lake, incoming_df, days))
        # Existing rows are already partitioned by day, so only the new rows need rebalancing.
        retained_df = latest_first.leading_rows(existing_df)
        lake.replace_days(
            retained_df.unionByName(new_df.hint("rebalance", "export_date"))
        )


def lake_write_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land each channel's first uploads extract of a day, then the reruns that replace it.

    Videos listed only by the earlier crawl are removed, while other channels and days are
    unchanged. Returns the lake's contents with its `year`, `month` and `day` partition columns.
    """
    rows = CrawlFolder(spark, data_dir).landed(ALL_VIDEOS)
    root = Warehouse(spark, warehouse_dir).root
    lake = LakeTable(spark, f"{root}/extracts/{ALL_VIDEOS.name}", rows.schema)
    # Duplicates have not been dropped yet and differ only by their row index in the file.
    rows = rows.withColumn("place", col("_metadata.row_index"))
    earliest_first = _RankedExtracts(rows, "playlist_id", asc("landed_at"), "place")
    land_extracts(
        lake,
        earliest_first.leading_rows(rows),
        "playlist_id",
        collect_distinct_days(earliest_first.sizes),
    )
    land_extracts(
        lake,
        earliest_first.trailing_rows(rows),
        "playlist_id",
        collect_distinct_days(earliest_first.trailing),
    )
    return (
        lake.read()
        .withColumns(date_key_parts("export_date"))
        .drop("export_date", "landed_at")
    )
