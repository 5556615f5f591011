"""Video performance reports."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expm1,
    lag,
    log1p,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    unix_date,
    when,
)

from viewledger.entities import ALL_VIDEOS, CHANNEL_OVERVIEW, VIDEO_DETAILS
from viewledger.functions.arithmetic import safe_divide
from viewledger.functions.casts import counter, parse_utc_date
from viewledger.functions.dates import date_key_to_date
from viewledger.functions.durations import duration_group
from viewledger.operators.joins import salted_join
from viewledger.operators.ordered import summarize
from viewledger.operators.ranking import top_n
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models

LAUNCH_DAYS = 30


def top_videos_per_channel(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each channel's top `n` videos by views gained.

    Unlike in the dashboard, the gain is measured between each video's own first and last non-null
    view counts. Ties are broken by ascending video id.
    """
    staging = open_staging(spark, data_dir)
    facts_with_views = models.video_facts(staging).dropna(subset="video_view_count")
    views_gained = max_by("video_view_count", "d_date") - min_by(
        "video_view_count", "d_date"
    )
    gains = facts_with_views.groupBy("video_id").agg(views_gained.alias("views_gained"))
    # Rank within each uploads playlist first, so only `n` rows per playlist reach the channel join.
    videos = staging.table(ALL_VIDEOS).join(gains, "video_id")
    top_videos = top_n(videos, ["playlist_id"], [desc("views_gained"), "video_id"], n)
    channels = staging.latest(CHANNEL_OVERVIEW).select("channel_id", "playlist_id")
    ranked = salted_join(
        channels, top_videos, ["playlist_id"], spread_by=["channel_id"]
    )
    return ranked.select(
        "channel_id", "rank_no", "video_id", "video_title", "views_gained"
    )


def video_launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cumulative views by duration group and age over each video's first 30 days.

    Includes the exact median because a single viral video can skew the mean.
    """
    staging = open_staging(spark, data_dir)
    videos = staging.latest(VIDEO_DETAILS).select(
        "video_id",
        parse_utc_date("published_at").alias("published"),
        duration_group("video_duration").alias("duration_group"),
    )
    launch_facts = (
        models.video_facts(staging)
        .join(videos, "video_id")
        .withColumn("age_days", datediff("d_date", "published"))
        .filter(col("age_days").between(0, LAUNCH_DAYS))
    )
    curve = summarize(launch_facts, ["duration_group", "age_days"], "video_view_count")
    return curve.withColumnsRenamed(
        {"count": "video_count", "mean": "mean_views", "median": "median_views"}
    )


def _engagement_rate(reaction_col: str) -> Column:
    """Compute reactions per view over the videos where both counters are non-null."""
    reactions = col(reaction_col)
    views = col("video_view_count")
    has_counts = reactions.isNotNull() & views.isNotNull()
    return safe_divide(
        F.sum(when(has_counts, reactions)), F.sum(when(has_counts, views))
    )


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes and comments per view for each video category on the latest crawl date.

    Each ratio only includes videos with both counters non-null, so hidden likes don't lower it.
    """
    staging = open_staging(spark, data_dir)
    facts = models.video_facts(staging, "category_id", "export_date")
    latest_facts = facts.filter(col("export_date") == staging.last_day(VIDEO_DETAILS))
    return latest_facts.groupBy("category_id").agg(
        count("*").alias("video_count"),
        F.sum("video_view_count").alias("view_total"),
        _engagement_rate("video_like_count").alias("likes_per_view"),
        _engagement_rate("video_comment_count").alias("comments_per_view"),
    )


def duration_effect_on_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress views on age per duration group, so that groups can be compared at the same age.

    Fits ln(1 + views) on ln(1 + age in days) by least squares, using each video's latest snapshot
    as one observation. The fit is null if all videos in a group have the same age.
    """
    latest = open_staging(spark, data_dir).latest(VIDEO_DETAILS)
    age = datediff(date_key_to_date("export_date"), parse_utc_date("published_at"))
    videos = latest.filter(age >= 0).select(
        duration_group("video_duration").alias("duration_group"),
        log1p(age).alias("log_age"),
        log1p(counter("video_view_count")).alias("log_views"),
    )
    ages_differ = F.min("log_age") < F.max("log_age")
    by_duration = videos.dropna().groupBy("duration_group")
    fits = by_duration.agg(
        count("*").alias("video_count"),
        when(ages_differ, regr_intercept("log_views", "log_age")).alias("intercept"),
        when(ages_differ, regr_slope("log_views", "log_age")).alias("slope"),
    )
    predicted_log_views = col("intercept") + col("slope") * math.log1p(LAUNCH_DAYS)
    return fits.withColumn("views_at_30_days", expm1(predicted_log_views))


def _views_per_day(window: WindowSpec) -> Column:
    """Compute views per day between the first and last non-null view counts in the window.

    Returns null if there are fewer than two.
    """
    views = col("video_view_count")
    snapshot = when(views.isNotNull(), struct("d_date", views.alias("views")))
    first = F.min(snapshot).over(window)
    last = F.max(snapshot).over(window)
    return try_divide(
        last["views"] - first["views"], datediff(last["d_date"], first["d_date"])
    )


def title_change_effect(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """List each video title change with the views per day before and after it.

    `changed_on` is the first snapshot date with the new title. The before window covers the `days`
    up to the last snapshot with the old title, and the after window the `days` from `changed_on`,
    so the interval containing the change is excluded from both.
    """
    facts = models.video_facts(open_staging(spark, data_dir), "video_title")
    window = Window.partitionBy("video_id").orderBy("day")
    view_rates = facts.withColumn("day", unix_date("d_date")).withColumns(
        {
            "pace_until": _views_per_day(window.rangeBetween(-days, 0)),
            "pace_from": _views_per_day(window.rangeBetween(0, days)),
        }
    )
    prev_snapshot = lag(struct("video_title", "pace_until")).over(window)
    compared = view_rates.withColumn("before", prev_snapshot).dropna(subset="before")
    return compared.filter(
        ~col("video_title").eqNullSafe(col("before.video_title"))
    ).select(
        "video_id",
        col("d_date").alias("changed_on"),
        col("before.video_title").alias("old_title"),
        col("video_title").alias("new_title"),
        col("before.pace_until").alias("views_per_day_before"),
        col("pace_from").alias("views_per_day_after"),
    )
