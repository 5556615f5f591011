"""Growth reports: deltas of cumulative counters between snapshots.

The delta is 0 for the first snapshot or when either value is null. Gaps are not interpolated, so
the first snapshot after a gap includes several days of growth. Negative deltas are preserved.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    get,
    grouping,
    lit,
    unix_date,
    weekday,
)

from viewledger.functions.dates import date_hierarchy
from viewledger.operators.joins import broadcast_join_days
from viewledger.plans.dashboard.measures import (
    CHANNEL_GROWTH,
    sum_counters,
    with_growth,
)
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models

_REACTION_TOTALS = {
    "like_total": "video_like_count",
    "comment_total": "video_comment_count",
}
_REACTION_GROWTH = {"like_per_day": "like_total", "comment_per_day": "comment_total"}


def channel_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's view, subscriber and video deltas since its previous snapshot."""
    facts = models.channel_facts(open_staging(spark, data_dir))
    growth = with_growth(facts, ["channel_id"], CHANNEL_GROWTH)
    return growth.select("channel_id", "d_date", "previous_date", *CHANNEL_GROWTH)


def channel_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's growth between consecutive Monday snapshots.

    This is daily growth with a date slicer applied: other days are filtered out before the lag is
    computed, so a missing Monday produces a two-week delta.
    """
    counters = {
        "view_growth": "view_count",
        "subscriber_growth": "subscriber_count",
        "video_growth": "video_count",
    }
    monday_facts = models.channel_facts(open_staging(spark, data_dir)).filter(
        weekday("d_date") == 0
    )
    growth = with_growth(monday_facts, ["channel_id"], counters)
    return growth.select("channel_id", "d_date", "previous_date", *counters)


def like_comment_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily like and comment growth across all videos.

    Deltas are computed from daily totals, so a missing video snapshot lowers that date's growth.
    """
    facts = models.video_facts(open_staging(spark, data_dir))
    daily = facts.groupBy("d_date").agg(*sum_counters(_REACTION_TOTALS))
    return with_growth(daily, [], _REACTION_GROWTH).drop("previous_date")


def publish_calendar_growth(
    spark: SparkSession,
    data_dir: str,
    date_filter: str = "weekday(d_date) < 5",
    video_filter: str = "duration_group <> '1. <=5m'",
) -> DataFrame:
    """Compute daily like and comment growth at each level of the video publish date hierarchy.

    Returns one series for all videos (`total`) and one per publish `year`, `quarter`, `month` and
    `day`. Videos with no publish date fall into a null group at each level.

    `date_filter` and `video_filter` are SQL predicates on the date and video dimensions, defaulting
    to weekdays and videos longer than five minutes. They are applied first, so growth is measured
    between consecutive selected dates.
    """
    staging = open_staging(spark, data_dir)
    levels = date_hierarchy("video_published_at", "published_")
    selected_videos = (
        models.videos_with_publish_date(staging)
        .withColumns(levels)
        .filter(video_filter)
    )
    selected_dates = models.snapshot_dates(staging).filter(date_filter)
    facts = broadcast_join_days(
        models.video_facts(staging), selected_dates, "d_date", "left_semi"
    )

    level_names = ["total", *(level.removeprefix("published_") for level in levels)]
    depth = sum(1 - grouping(level) for level in levels)
    grouping_sets = [
        ["d_date", *list(levels)[:level_count]]
        for level_count in range(len(level_names))
    ]
    daily = (
        facts.join(selected_videos, "video_id")
        .groupingSets(grouping_sets, *levels, "d_date")
        .agg(
            get(lit(level_names), depth).alias("level_name"),
            count("*").alias("video_count"),
            *sum_counters(_REACTION_TOTALS),
        )
    )
    growth = with_growth(daily, ["level_name", *levels], _REACTION_GROWTH)
    measures = ["video_count", *_REACTION_TOTALS, *_REACTION_GROWTH]
    return growth.select("level_name", *levels, "d_date", *measures)


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's deltas since its previous snapshot and its rolling 7-day view gain.

    The window spans calendar days, so it includes fewer snapshots when there are gaps.
    """
    counters = {
        "views_gained": "video_view_count",
        "likes_gained": "video_like_count",
        "comments_gained": "video_comment_count",
    }
    rolling_7d_window = (
        Window.partitionBy("video_id").orderBy(unix_date("d_date")).rangeBetween(-6, 0)
    )
    growth = with_growth(
        models.video_facts(open_staging(spark, data_dir)), ["video_id"], counters
    )
    return growth.select(
        "video_id",
        "d_date",
        datediff("d_date", "previous_date").alias("days_since_previous"),
        *counters,
        F.sum("views_gained").over(rolling_7d_window).alias("views_gained_7d"),
    )
