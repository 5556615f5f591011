"""Streaming jobs for comments. Each returns its stored result after processing available input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros
from pyspark.sql.types import StructType

from viewledger.entities import VIDEO_COMMENTS
from viewledger.functions.casts import parse_utc_date, utc_time
from viewledger.functions.dates import (
    date_to_date_key,
    to_utc_date,
    truncate_to_utc_hour,
)
from viewledger.operators import loads
from viewledger.operators.ranking import keep_first
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.marks import (
    WatermarkTable,
    micros_to_datetime,
    filter_updated_posts,
)
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.pages import flatten, parse_entity_pages
from viewledger.sources.warehouse import MODELS, STAGING, Warehouse
from viewledger.streaming.runner import StreamRun

_VERSIONS_SCHEMA = (
    "comment_id string, comment_updated_at timestamp, channel_id string, video_id string,"
    " comment_author_channel_id string, comment_text_display string, comment_like_count long,"
    " sighting struct<page_id: long, item_no: int>, edit_day string"
)
_EVENT_KEY_COLUMNS = ["channel_id", "comment_id", "event_time"]
_EVENTS_SCHEMA = "channel_id string, comment_id string, event_time timestamp, year int"
_VOLUME_SCHEMA = (
    "channel_id string, window_start timestamp, event_count long, first_event timestamp,"
    " last_event timestamp, year int"
)

NEXT_WATERMARK_NAME = "comment_versions_rows"
"""The stream's watermark. The daily run uses its own, to avoid skipping stream-only rows."""


def stream_new_comments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    name: str = "new_comments",
) -> DataFrame:
    """Store new and edited comments, deduplicated across overlapping crawls.

    Each version keeps the values from its first fetch, and failed pages are skipped. A batch
    appends new versions, and rewrites a date partition only if it has an earlier occurrence.

    Pages do not arrive in edit-time order, so the cutoff is fixed when the named stream first
    starts: the later of the crawl folder's row watermark and the warehouse's
    `comment_versions_rows`. After all writes finish, the latter advances to the latest edit time.
    `checkpoint_lookup` exposes it to the crawler, and a stream with a new `name` starts from it.
    """
    crawl = CrawlFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run = StreamRun(crawl, warehouse, name)
    table = warehouse.table(
        STAGING, "comment_versions", StructType.fromDDL(_VERSIONS_SCHEMA), "edit_day"
    )
    start_watermark = _get_start_watermark(crawl, warehouse, run)

    comments_df = flatten(
        parse_entity_pages(run.pages(), VIDEO_COMMENTS), VIDEO_COMMENTS
    )
    versions_df = filter_updated_posts(
        comments_df, VIDEO_COMMENTS, {VIDEO_COMMENTS.row_mark: start_watermark}
    ).withColumns(
        {
            "edit_day": date_to_date_key(parse_utc_date("comment_updated_at")),
            "comment_updated_at": utc_time("comment_updated_at"),
            "sighting": struct("page_id", "item_no"),
        }
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize so that the batch's pages are parsed only once.
        deduped_df = materialize(keep_first(batch_df, VIDEO_COMMENTS.key, ["sighting"]))
        date_filter = col("edit_day").between(
            *deduped_df.agg(F.min("edit_day"), F.max("edit_day")).first()
        )
        loads.append_in_order(
            table, deduped_df, VIDEO_COMMENTS.key, "sighting", within=date_filter
        )
        delete_materialized(deduped_df)

    run.drain(versions_df.select(table.schema.names), write_batch)
    latest_partition_df = table.read(table.partitions()[-1:])
    (latest_edit_micros,) = latest_partition_df.agg(
        unix_micros(F.max("comment_updated_at"))
    ).first()
    warehouse.marks.advance(
        [
            (NEXT_WATERMARK_NAME, start_watermark),
            (NEXT_WATERMARK_NAME, micros_to_datetime(latest_edit_micros)),
        ]
    )
    return table.read().select("*", "sighting.page_id").drop("sighting", "edit_day")


def _get_start_watermark(
    crawl: CrawlFolder, warehouse: Warehouse, run: StreamRun
) -> datetime | None:
    """Return the stream's start watermark, saving it in the stream's folder on the first run."""
    watermark_table = WatermarkTable(crawl.spark, f"{run.folder}/cut_off")
    crawl_watermark_df = crawl.checkpoints().filter(
        col("table_name") == VIDEO_COMMENTS.row_mark
    )
    stream_watermark_df = warehouse.checkpoints().filter(
        col("table_name") == NEXT_WATERMARK_NAME
    )
    watermark_table.table.create_if_absent(
        crawl_watermark_df.unionByName(stream_watermark_df)
    )
    return watermark_table.newest()


def stream_comment_volume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct versions of new and edited comments per channel and UTC hour.

    The query is stateless. Each batch is deduplicated against a year-partitioned table of seen
    versions, reading only the batch's time range, so late events are never dropped. Batches append
    partial hourly counts, and each run ends by re-aggregating the affected year partitions.
    """
    crawl = CrawlFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run = StreamRun(crawl, warehouse, "comment_volume")
    events_table = warehouse.table(
        STAGING, "comment_events", StructType.fromDDL(_EVENTS_SCHEMA), "year"
    )
    volume_table = warehouse.table(
        MODELS, "comment_volume", StructType.fromDDL(_VOLUME_SCHEMA), "year"
    )
    event_time = col("event_time")

    def count_new_events(batch_df: DataFrame, batch_id: int) -> None:
        min_micros, max_micros = batch_df.agg(
            unix_micros(F.min(event_time)), unix_micros(F.max(event_time))
        ).first()
        time_filter = event_time.between(
            micros_to_datetime(min_micros), micros_to_datetime(max_micros)
        )
        unseen_df = batch_df.distinct().join(
            events_table.read().filter(time_filter), _EVENT_KEY_COLUMNS, "left_anti"
        )
        events_df = materialize(
            unseen_df.withColumn("year", F.year(to_utc_date(event_time)))
        )
        # Write the counts first, labelled with the batch ID, so that a replay can skip them.
        if volume_table.label() != str(batch_id):
            event_metrics = {
                "event_count": lit(1),
                "first_event": event_time,
                "last_event": event_time,
            }
            hourly_df = _aggregate_hourly(
                events_df.withColumns(
                    {"window_start": truncate_to_utc_hour(event_time), **event_metrics}
                )
            )
            volume_table.append(
                hourly_df.hint("rebalance", "year"), label=str(batch_id)
            )
        events_table.append(events_df.hint("rebalance", "year"))
        delete_materialized(events_df)

    comments_df = run.landed(VIDEO_COMMENTS).withColumn(
        "event_time", utc_time("comment_updated_at")
    )
    run.drain(
        comments_df.select(_EVENT_KEY_COLUMNS).dropna(subset="event_time"),
        count_new_events,
    )
    if years_to_merge := [
        year
        for year in volume_table.partitions()
        if len(volume_table.folders([year])) > 1
    ]:
        volume_table.replace_partitions(
            _aggregate_hourly(volume_table.read(years_to_merge)).hint(
                "rebalance", "year"
            )
        )
        volume_table.release_own_writes()
    return volume_table.read().drop("year")


def _aggregate_hourly(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("channel_id", "window_start", "year").agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
