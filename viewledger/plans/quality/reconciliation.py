"""Reconciliation of well-formed rows: snapshot gaps, counter decreases and mismatched totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    date_add,
    date_sub,
    desc,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
)

from viewledger.entities import (
    ALL_VIDEOS,
    CHANNEL_OVERVIEW,
    VIDEO_COMMENTS,
    VIDEO_COUNTERS,
    VIDEO_DETAILS,
    VIDEO_REPLIES,
)
from viewledger.functions.dates import date_key_to_date
from viewledger.operators.joins import find_hot_keys, salted_join
from viewledger.plans.staging.tables import LakeStaging, open_staging
from viewledger.plans.star import models
from viewledger.sources.warehouse import open_lake

# Identifies one crawl of a channel's uploads playlist.
_LISTING_KEY = ["playlist_id", "export_date"]


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges between consecutive snapshots of each video.

    Growth during a gap is attributed to the next snapshot. `crawled_days` counts the missing days
    on which other videos were crawled; 0 indicates a full crawl outage.
    """
    staging = open_staging(spark, data_dir)
    day = date_key_to_date("export_date")
    # The array holds one value per crawl date, regardless of row count.
    crawl_dates = staging.days(VIDEO_DETAILS).agg(collect_list(day)).scalar()
    snapshots = (
        staging.rows(VIDEO_DETAILS).select("video_id", day.alias("day")).distinct()
    )
    prev_day = lag("day").over(Window.partitionBy("video_id").orderBy("day"))
    gaps = snapshots.select(
        "video_id",
        date_add(prev_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
    )
    gap_dates = sequence("gap_start", "gap_end")
    crawled_gap_dates = array_intersect(gap_dates, crawl_dates)
    return gaps.filter(col("gap_start") <= col("gap_end")).withColumns(
        {"missing_days": size(gap_dates), "crawled_days": size(crawled_gap_dates)}
    )


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots where a video's cumulative counter is below its previous non-null value.

    Each drop appears as negative growth. If the next non-null value has `recovered`, the drop was
    probably a stale response; otherwise, views or comments were actually removed. `recovered` is
    null when there is no later value.
    """
    facts = models.video_facts(open_staging(spark, data_dir))
    counters = facts.unpivot(
        ["video_id", "d_date"], VIDEO_COUNTERS, "counter_name", "value"
    ).dropna()
    window = Window.partitionBy("video_id", "counter_name").orderBy("d_date")
    prev_value = lag("value").over(window)
    next_value = lead("value").over(window)
    compared = counters.withColumns(
        {"previous_value": prev_value, "recovered": next_value >= prev_value}
    )
    return compared.filter(col("value") < col("previous_value"))


def vanished_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged videos that are missing from later crawls of their channel.

    Upserts never delete these rows. A video is not reported just because its channel is no longer
    crawled. Reads from the lake because staging does not retain each channel's crawl dates.
    """
    lake = LakeStaging(open_lake(spark, data_dir))
    crawls = lake.rows(ALL_VIDEOS).groupBy(_LISTING_KEY).count()
    newest_first = Window.partitionBy("playlist_id").orderBy(desc("export_date"))
    crawl_history = crawls.withColumns(
        {
            "first_missed": date_key_to_date(lag("export_date").over(newest_first)),
            "crawls_missed": row_number().over(newest_first).cast("long") - 1,
        }
    )
    missing_videos = salted_join(
        lake.table(ALL_VIDEOS),
        crawl_history.filter(col("crawls_missed") > 0),
        _LISTING_KEY,
        spread_by=["video_id"],
        hot=find_hot_keys(crawls, _LISTING_KEY, counted_in="count"),
    )
    last_seen = date_key_to_date("export_date").alias("last_seen")
    return missing_videos.select(
        "video_id",
        "playlist_id",
        "video_title",
        last_seen,
        "first_missed",
        "crawls_missed",
    )


def reconcile_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's reported video and view counts with the totals of its listed videos.

    A mismatch suggests hidden videos or a crawl with missing pages. Reads from the lake because
    staging retains only the latest listing of each video.
    """
    lake = LakeStaging(open_lake(spark, data_dir))
    entries = (
        lake.rows(ALL_VIDEOS).select(*_LISTING_KEY, "video_id").dropna().distinct()
    )
    facts = models.video_facts(lake, "export_date")
    entries_with_facts = entries.join(facts, ["video_id", "export_date"], "left")
    totals = entries_with_facts.groupBy(_LISTING_KEY).agg(
        count("*").alias("listed_videos"),
        count("d_date").alias("detailed_videos"),
        F.sum("video_view_count").alias("summed_views"),
    )
    reported = models.channel_facts(lake, *_LISTING_KEY)
    # Channels without an uploads playlist all share one join key, which can skew the join.
    hot_keys = find_hot_keys(lake.rows(CHANNEL_OVERVIEW), _LISTING_KEY)
    joined = salted_join(
        reported, totals, _LISTING_KEY, "left", spread_by=["channel_id"], hot=hot_keys
    )
    return joined.fillna(
        0, ["listed_videos", "detailed_videos", "summed_views"]
    ).selectExpr(
        "channel_id",
        "d_date",
        "video_count AS reported_videos",
        "listed_videos",
        "detailed_videos",
        "video_count - listed_videos AS video_difference",
        "view_count AS reported_views",
        "summed_views",
        "view_count - summed_views AS view_difference",
    )


def reconcile_reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported and stored reply counts of each video's comment threads.

    Pages embed only a few replies per thread, so long threads are truncated (`short_threads`). A
    thread is *stale* if its stored replies exceed its latest reported count.
    """
    staging = open_staging(spark, data_dir)
    by_thread = staging.rows(VIDEO_REPLIES).groupBy(
        col("comment_id_parrent").alias("comment_id")
    )
    stored_counts = by_thread.agg(countDistinct("reply_comment_id").alias("stored"))
    threads = staging.latest(VIDEO_COMMENTS).join(stored_counts, "comment_id", "left")
    reported_count = col("comment_reply_count").cast("long").alias("reported")
    counts = threads.select("video_id", reported_count, "stored").fillna(0)
    count_diff = col("reported") - col("stored")
    return counts.groupBy("video_id").agg(
        count("*").alias("thread_count"),
        F.sum("reported").alias("reported_replies"),
        F.sum("stored").alias("stored_replies"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_replies"),
        count_if(count_diff > 0).alias("short_threads"),
        count_if(count_diff < 0).alias("stale_threads"),
    )
