"""Compact the small files created by daily appends to a table."""

from collections import Counter
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, countDistinct, left, lit
from pyspark.sql.types import StructType

from viewledger.entities import VIDEO_COMMENTS
from viewledger.functions.dates import to_utc_date
from viewledger.functions.hashing import row_hash
from viewledger.operators.compaction import TARGET_MEGABYTES, compact
from viewledger.operators.joins import broadcast_join_days
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.files import list_data_files, create_literal_df
from viewledger.sources.lake import collect_distinct_days
from viewledger.sources.tables import StoredTable
from viewledger.sources.warehouse import STAGING, Warehouse


def compact_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    target_megabytes: int = TARGET_MEGABYTES,
) -> DataFrame:
    """Append all comment rows to a log table, one landing date at a time, then compact it.

    Late-arriving data leaves several small files in a crawl date partition. Compaction rewrites
    each partition into as few files as its size allows, and files that this run both wrote and
    replaced are deleted. Landing dates already in the log are skipped.

    Returns each partition's file count before and after compaction, with a row count and checksum
    of the data as read back. The `compact` command does the same for any stored table.
    """
    comments_df = CrawlFolder(spark, data_dir).landed(VIDEO_COMMENTS)
    hashed_df = comments_df.withColumn(
        "row_hash", row_hash(VIDEO_COMMENTS.staged_columns)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(
        STAGING, "video_comments_log", hashed_df.schema, "export_date"
    )
    last_appended_day = table.label()
    for day in collect_distinct_days(
        hashed_df.withColumn("day", to_utc_date("landed_at")), "day"
    ):
        if (label := f"{day:%Y%m%d}") > last_appended_day:
            table.append(_filter_by_landing_date(hashed_df, day), label)

    before_df = _count_files_by_day(table, "files_before")
    compact(table, target_megabytes << 20)
    table.release_own_writes()

    checksum = F.sum(conv(left("row_hash", lit(8)), 16, 10).cast("long"))
    stats_df = (
        table.read()
        .groupBy("export_date")
        .agg(
            count("*").alias("row_count"),
            countDistinct(to_utc_date("landed_at")).alias("write_count"),
            checksum.alias("hash_sum"),
        )
    )
    after_df = _count_files_by_day(table, "files_after")
    return broadcast_join_days(
        broadcast_join_days(stats_df, before_df, "export_date"), after_df, "export_date"
    )


def _filter_by_landing_date(df: DataFrame, day: date) -> DataFrame:
    """Filter to one UTC landing date, using a timestamp range so the scan can skip other files."""
    start = datetime.combine(day, time(), UTC)
    landed_at = col("landed_at")
    return df.filter(
        (landed_at >= lit(start)) & (landed_at < lit(start + timedelta(days=1)))
    )


def _count_files_by_day(table: StoredTable, count_column: str) -> DataFrame:
    files = list_data_files(table.spark, table.folders())
    counts = Counter(file.path.rpartition("=")[2].partition("/")[0] for file in files)
    schema = StructType.fromDDL(f"export_date string, {count_column} long")
    return create_literal_df(table.spark, schema, counts.items())
