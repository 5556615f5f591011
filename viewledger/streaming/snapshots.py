"""Streaming jobs for daily snapshots. Each returns its table after processing available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when
from pyspark.sql.types import StructType

from viewledger.entities import (
    CHANNEL_COUNTERS,
    CHANNEL_OVERVIEW,
    PLAYLIST,
    VIDEO_DETAILS,
)
from viewledger.functions.arithmetic import snapshot_delta
from viewledger.functions.casts import counter
from viewledger.functions.dates import date_key_to_date
from viewledger.operators import loads
from viewledger.operators.history import scd2_from_snapshots
from viewledger.operators.ranking import keep_last, top_n
from viewledger.plans.dashboard.measures import CHANNEL_GROWTH
from viewledger.plans.staging.batches import load_batch
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.lake import collect_distinct_days
from viewledger.sources.warehouse import MODELS, STAGING, Warehouse
from viewledger.streaming.runner import StreamRun

_SNAPSHOT_TYPE = (
    "struct<d_date: date, arrival_no: long,"
    " view_count: long, subscriber_count: long, video_count: long>"
)
_CHANNEL_STATE_SCHEMA = (
    f"channel_id string, last {_SNAPSHOT_TYPE}, previous {_SNAPSHOT_TYPE}"
)
_TITLE_SNAPSHOTS_SCHEMA = (
    "playlist_id string, playlist_title string, arrival_no long, export_date string"
)
_TITLE_HISTORY_SCHEMA = "playlist_id string, start_date date, playlist_title string, end_date date, is_active boolean"


def stream_lake_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert incoming lake files into the video snapshot table.

    A batch rewrites only the date partitions it contains. Every load records each row's arrival
    order, so a late file cannot overwrite a newer row, regardless of which job wrote it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = StreamRun(CrawlFolder(spark, data_dir), warehouse, "video_snapshots")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        load_batch(warehouse, VIDEO_DETAILS, batch_df, in_order=True)

    run.drain(run.landed(VIDEO_DETAILS), upsert_batch)
    return warehouse.staged(VIDEO_DETAILS)


def _get_latest_two_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return each channel's `last` and `previous` snapshots, from its two latest distinct dates."""
    daily_df = keep_last(snapshots_df, ["channel_id", "d_date"], ["arrival_no"])
    latest_df = top_n(daily_df, ["channel_id"], [desc("d_date")], 2)
    snapshot = struct("d_date", "arrival_no", *CHANNEL_COUNTERS)
    return latest_df.groupBy("channel_id").agg(
        F.max(snapshot).alias("last"),
        F.max(when(col("rank_no") == 2, snapshot)).alias("previous"),
    )


def stream_channel_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each channel's current counters and growth since its previous snapshot.

    The only state is each channel's two latest snapshots: a late snapshot either replaces one of
    them or can be discarded. A batch processes only the channels it contains and their buckets.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = StreamRun(CrawlFolder(spark, data_dir), warehouse, "channel_growth")
    key = ["channel_id"]
    table = warehouse.bucketed(
        MODELS, "channel_growth", key, StructType.fromDDL(_CHANNEL_STATE_SCHEMA)
    )
    snapshots_df = run.landed(CHANNEL_OVERVIEW).select(
        "channel_id",
        date_key_to_date("export_date").alias("d_date"),
        "arrival_no",
        *(counter(name).alias(name) for name in CHANNEL_COUNTERS),
    )

    def update_state(batch_df: DataFrame, _: int) -> None:
        def merge_snapshots(existing_df: DataFrame, _: DataFrame) -> DataFrame:
            existing_snapshots_df = existing_df.select(
                "channel_id", inline(array("last", "previous"))
            )
            return _get_latest_two_snapshots(
                batch_df.unionByName(existing_snapshots_df.dropna(subset="d_date"))
            )

        loads.recompute_keys(table, batch_df, key, merge_snapshots)

    run.drain(snapshots_df, update_state)
    last, previous = col("last"), col("previous")
    return table.read().select(
        "channel_id",
        last["d_date"].alias("last_date"),
        previous["d_date"].alias("previous_date"),
        *(last[name].alias(name) for name in CHANNEL_COUNTERS),
        *(
            snapshot_delta(last[counter_name], previous[counter_name]).alias(name)
            for name, counter_name in CHANNEL_GROWTH.items()
        ),
    )


def stream_playlist_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of playlist titles, correcting it for late-arriving files.

    A late snapshot can split a version or merge two, which cannot be derived from the history
    alone, so daily titles are stored too. A batch recomputes only its own playlists, using daily
    titles from its earliest date onward and existing versions for earlier dates.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = StreamRun(CrawlFolder(spark, data_dir), warehouse, "playlist_history")
    titles_table = warehouse.table(
        STAGING,
        "playlist_titles",
        StructType.fromDDL(_TITLE_SNAPSHOTS_SCHEMA),
        "export_date",
    )
    key = ["playlist_id"]
    snapshot_columns = ["playlist_id", "start_date", "playlist_title"]
    schema = StructType.fromDDL(_TITLE_HISTORY_SCHEMA)
    history_table = warehouse.bucketed(STAGING, "playlist_versions", key, schema)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        days = collect_distinct_days(batch_df)
        if not days:
            return
        snapshot_key = [*key, "export_date"]
        first_day = lit(days[0])
        latest_df = keep_last(batch_df, snapshot_key, ["arrival_no"])
        loads.upsert_in_order(titles_table, latest_df, snapshot_key, "arrival_no", days)

        def rebuild_history(existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
            earlier_versions_df = existing_df.filter(
                col("start_date") < date_key_to_date(first_day)
            )
            recent_titles_df = titles_table.read().filter(
                col("export_date") >= first_day
            )
            affected_titles_df = recent_titles_df.join(keys_df, key, "left_semi")
            dated_titles_df = affected_titles_df.withColumn(
                "start_date", date_key_to_date("export_date")
            )
            snapshots_df = earlier_versions_df.select(snapshot_columns).unionByName(
                dated_titles_df.select(snapshot_columns)
            )
            return scd2_from_snapshots(snapshots_df, key, ["playlist_title"])

        loads.recompute_keys(history_table, batch_df, key, rebuild_history)

    run.drain(run.landed(PLAYLIST).select(titles_table.schema.names), merge_batch)
    return history_table.read()
