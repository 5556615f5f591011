"""SCD Type 2 tables that retain the values an upsert would overwrite, with effective dates."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.entities import CHANNEL_OVERVIEW, VIDEO_DETAILS
from viewledger.functions.dates import date_key_to_date
from viewledger.functions.hashing import row_hash
from viewledger.operators.history import scd2_from_snapshots
from viewledger.plans.staging.batches import load_history
from viewledger.plans.staging.strategies import split_at_mark
from viewledger.plans.staging.tables import open_staging
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.warehouse import STAGING, Warehouse


def scd2_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the history of video titles, categories and durations from all daily snapshots.

    A version starts on the crawl date its values first appeared and ends the day before the next
    version starts. Missing snapshots do not close a version, so a video's latest is always active.
    """
    tracked_columns = ["video_title", "category_id", "video_duration"]
    staged_df = open_staging(spark, data_dir).table(VIDEO_DETAILS)
    snapshots_df = staged_df.select(
        "video_id",
        date_key_to_date("export_date").alias("start_date"),
        "video_title",
        "category_id",
        staged_df["video_duration"].cast("long"),
    )
    versions_df = scd2_from_snapshots(snapshots_df, ["video_id"], tracked_columns)
    table = Warehouse(spark, warehouse_dir).table(STAGING, "video_versions")
    table.replace(
        versions_df.withColumn("row_hash", row_hash(["video_id", *tracked_columns]))
    )
    return table.read().select(
        "video_id",
        "start_date",
        "version_no",
        *tracked_columns,
        "end_date",
        "is_active"
    )


def scd2_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge newly landed rows into the history of channel names, descriptions and countries.

    A row is effective from its landing date. Every row is applied, so a change reverted on the
    same day still creates a version that starts and ends on that day. The merge is idempotent.
    """
    tracked_columns = ["channel_name", "description", "country"]
    initial_df, batch_df = split_at_mark(CrawlFolder(spark, data_dir), CHANNEL_OVERVIEW)
    table = Warehouse(spark, warehouse_dir).bucketed(
        STAGING, "channel_versions", ["channel_id"]
    )
    if not table.exists():
        load_history(table, initial_df, ["channel_id"], tracked_columns)
    load_history(table, batch_df, ["channel_id"], tracked_columns)
    return table.read().select(
        "channel_id",
        "version_no",
        *tracked_columns,
        "start_date",
        "end_date",
        "is_active"
    )
