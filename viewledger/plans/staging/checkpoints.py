"""Inspect and manually advance watermarks. Regular loads advance them automatically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from viewledger.entities import ENTITIES
from viewledger.functions.casts import utc_time
from viewledger.operators.joins import union_all
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.lake import Lake
from viewledger.sources.marks import WATERMARK_NAMES, is_after_watermark, get_watermarks
from viewledger.sources.warehouse import Warehouse, open_lake


def _compute_backlog(lake: Lake, checkpoints_df: DataFrame) -> DataFrame:
    """Return the count and time range of pending lake rows per watermark, stored or missing."""
    watermarks = get_watermarks(
        checkpoints_df, [*WATERMARK_NAMES, *map(lake.mark_name, ENTITIES)]
    )
    backlog_dfs = []
    for entity in ENTITIES:
        watermark_columns = {lake.mark_name(entity): col("landed_at")}
        if entity.updated_at:
            watermark_columns[entity.row_mark] = utc_time(entity.updated_at)
        for name, timestamp in watermark_columns.items():
            pending_df = lake.landed(entity).filter(
                is_after_watermark(timestamp, watermarks.get(name))
            )
            backlog_dfs.append(
                pending_df.agg(
                    lit(name).alias("table_name"),
                    count("*").alias("waiting_rows"),
                    F.min(timestamp).alias("oldest_waiting"),
                    F.max(timestamp).alias("newest_waiting"),
                )
            )
    return checkpoints_df.join(union_all(backlog_dfs), "table_name", "full").fillna(
        {"waiting_rows": 0}
    )


def checkpoint_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each load's watermark and its backlog of pending rows.

    Watermarks come from the warehouse if one is given, otherwise from the lake. All rows are
    pending for a null or missing watermark, and none for a name that no table tracks. This job is
    read-only, so monitoring can run it at any time.
    """
    lake = open_lake(spark, data_dir)
    checkpoint_store = Warehouse(spark, warehouse_dir) if warehouse_dir else lake
    return _compute_backlog(lake, checkpoint_store.checkpoints())


def checkpoint_advance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Advance each file and row watermark to its latest lake timestamp, and report skipped rows.

    No data is loaded: this marks staging as up to date, for example after a restore from backup.
    A new warehouse starts from the crawl folder's checkpoints. Watermarks never move backwards,
    and names that no table tracks are left unchanged.
    """
    crawl = CrawlFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.marks.table.create_if_absent(crawl.checkpoints())
    updates_table = warehouse.table("control", "last_advance")
    updates_table.replace(
        _compute_backlog(crawl, warehouse.checkpoints()).select(
            "table_name",
            col("last_updated").alias("old_mark"),
            coalesce("newest_waiting", "last_updated").alias("last_updated"),
            col("waiting_rows").alias("new_rows"),
        )
    )
    warehouse.marks.upsert(updates_table.read())
    return updates_table.read()
