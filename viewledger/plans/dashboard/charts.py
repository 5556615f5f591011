"""Dashboard charts: views gained per video and counter trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from viewledger.entities import CHANNEL_OVERVIEW, VIDEO_DETAILS
from viewledger.operators.joins import broadcast_join_days
from viewledger.plans.dashboard.measures import (
    sum_counters,
    views_gained,
    with_view_per_video,
)
from viewledger.plans.staging.tables import Staging, open_staging
from viewledger.plans.star import models


def _view_per_video(
    staging: Staging, videos: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Compute average views gained per video by `group_columns`, over all snapshot dates.

    `videos` must have exactly one row per video that has facts. Counters are read and shuffled
    only for the first and last dates.
    """
    export_date, (first_date, last_date) = col(
        "export_date"
    ), staging.first_and_last_day(CHANNEL_OVERVIEW)
    boundary_facts = models.video_facts(staging, "export_date").filter(
        export_date.isin(first_date, last_date)
    )
    gains = boundary_facts.groupBy("video_id").agg(
        views_gained(export_date == first_date, export_date == last_date)
    )
    group_totals = (
        videos.join(gains, "video_id", "left")
        .groupBy(*group_columns)
        .agg(
            F.sum("views_gained").alias("views_gained"), count("*").alias("video_count")
        )
    )
    return with_view_per_video(group_totals)


def view_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average views gained per video between the first and last snapshot dates."""
    staging = open_staging(spark, data_dir)
    return _view_per_video(
        staging, staging.rows(VIDEO_DETAILS).select("video_id").distinct(), []
    )


def view_per_video_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average views gained per video by duration group, for the dashboard's main chart.

    The gain is a group's views on the last snapshot date minus its views on the first, so a video
    that is no longer present reduces it. Videos in no uploads playlist fall into a null group.
    """
    staging = open_staging(spark, data_dir)
    return _view_per_video(
        staging, models.video_duration_groups(staging), ["duration_group"]
    )


def view_per_video_by_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average views gained per video by playlist.

    Each video is attributed to its curated playlist, falling back to its channel's uploads
    playlist. Videos in no uploads playlist fall into a null group.
    """
    staging = open_staging(spark, data_dir)
    video_ids = staging.rows(VIDEO_DETAILS).select("video_id").distinct()
    videos = video_ids.join(models.uploads(staging), "video_id", "left")
    return _view_per_video(staging, videos, ["playlist_id", "playlist_title"])


def view_per_video_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average views gained per video for each week of the month.

    The gain is measured between the first and last snapshot dates within each week.
    """
    staging = open_staging(spark, data_dir)
    week_columns = ["year", "month", "week"]
    week_window = Window.partitionBy(*week_columns)
    dates = models.snapshot_dates(staging).withColumns(
        {
            "first_date": F.min("d_date").over(week_window),
            "last_date": F.max("d_date").over(week_window),
        }
    )
    facts = broadcast_join_days(models.video_facts(staging), dates, "d_date")
    snapshot_date = col("d_date")
    weekly_totals = facts.groupBy(*week_columns, "first_date", "last_date").agg(
        views_gained(
            snapshot_date == col("first_date"), snapshot_date == col("last_date")
        ),
        countDistinct("video_id").alias("video_count"),
    )
    return with_view_per_video(weekly_totals)


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum video views, likes and comments by snapshot date and duration group.

    A video's latest duration determines its group on all dates, so trimming a video does not
    cause a jump in any series.
    """
    staging = open_staging(spark, data_dir)
    counters = {
        "view_total": "video_view_count",
        "like_total": "video_like_count",
        "comment_total": "video_comment_count",
    }
    facts = models.video_facts(staging).join(
        models.video_duration_groups(staging), "video_id", "left"
    )
    grouped = facts.groupBy("d_date", "duration_group")
    return grouped.agg(count("*").alias("video_count"), *sum_counters(counters))


def channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum channel views, subscribers and videos by snapshot date and current country.

    Channels with no snapshot on a date are excluded from its totals. Use `channel_count` to
    identify the resulting dips.
    """
    staging = open_staging(spark, data_dir)
    counters = {
        "view_total": "view_count",
        "subscriber_total": "subscriber_count",
        "video_total": "video_count",
    }
    facts = models.channel_facts(staging).join(
        models.current_channels(staging), "channel_id"
    )
    grouped = facts.groupBy("d_date", "country")
    return grouped.agg(count("*").alias("channel_count"), *sum_counters(counters))
