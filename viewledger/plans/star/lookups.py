"""Dimension, calendar and point-in-time joins for the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from viewledger.entities import (
    ALL_VIDEOS,
    VIDEO_COMMENTS,
    VIDEO_COUNTERS,
    VIDEO_DETAILS,
)
from viewledger.functions.casts import parse_utc_date
from viewledger.functions.dates import date_key_to_date
from viewledger.operators.history import join_as_of, scd2_from_snapshots
from viewledger.operators.joins import (
    find_hot_keys,
    broadcast_join_days,
    union_labelled,
)
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's dense calendars for snapshot, channel launch and upload dates.

    Each covers every day of the years its dates span, so that chart axes include empty periods.
    """
    staging = open_staging(spark, data_dir)
    date_dfs = {
        "snapshot": models.snapshot_dates(staging).select("d_date"),
        "channel_published": models.channel_variants(staging).select("published_at"),
        "video_published": staging.table(ALL_VIDEOS).select(
            parse_utc_date("video_published_at")
        ),
    }
    calendars = {
        name: models.build_full_year_calendar(df.toDF("d_date"))
        for name, df in date_dfs.items()
    }
    return union_labelled(calendars, "calendar_name").drop("position")


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize video facts with video and date attributes, for tools that need a single table.

    Each fact row appears exactly once. Attributes are null where a dimension has no matching row.
    """
    staging = open_staging(spark, data_dir)
    attributes = ["video_title", "video_duration", "playlist_id", "playlist_title"]
    enriched = models.video_facts(staging).join(
        models.current_videos(staging), "video_id", "left"
    )
    wide = broadcast_join_days(
        enriched, models.snapshot_dates(staging), "d_date", "left"
    )
    return wide.select(
        "video_id", "d_date", *VIDEO_COUNTERS, *attributes, "week", "month", "year"
    )


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upload count and total duration in seconds by month, including empty months.

    `sort_position` puts the month and quarter labels in calendar order.
    """
    staging = open_staging(spark, data_dir)
    month = trunc(parse_utc_date("video_published_at"), "month").alias("d_date")
    videos = staging.table(ALL_VIDEOS).select("video_id", month).dropna()
    with_durations = videos.join(models.current_durations(staging), "video_id", "left")
    monthly = with_durations.groupBy("d_date").agg(
        count("*").alias("video_count"), F.sum("video_duration").alias("total_duration")
    )
    all_months = broadcast_join_days(
        models.build_full_year_calendar(videos, "1 month"), monthly, "d_date", "left"
    )
    return all_months.fillna({"video_count": 0}).select(
        "year",
        "month_no",
        "month_name",
        "quarter_label",
        (col("position") + 1).alias("sort_position"),
        "video_count",
        "total_duration",
    )


def join_title_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the video title and its effective date as of each comment's publish date.

    A comment may refer to a title that has since changed. Both columns are null for comments
    that predate the video's first snapshot.
    """
    staging = open_staging(spark, data_dir)
    comments = staging.latest(VIDEO_COMMENTS).select(
        "comment_id",
        "video_id",
        parse_utc_date("comment_published_at").alias("comment_date"),
    )
    snapshots = staging.table(VIDEO_DETAILS).select(
        "video_id", "video_title", date_key_to_date("export_date").alias("start_date")
    )
    joined = join_as_of(
        comments,
        scd2_from_snapshots(snapshots, ["video_id"], ["video_title"]),
        "video_id",
        "comment_date",
        spread_by=["comment_id"],
        hot=find_hot_keys(staging.rows(VIDEO_COMMENTS), ["video_id"]),
    )
    return joined.select(
        *comments.columns, "video_title", col("start_date").alias("title_since")
    )
