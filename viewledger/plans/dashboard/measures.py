"""Shared definitions and expressions for the dashboard's nine measures.

Counters are cumulative and therefore semi-additive: they are summed within a date, never across
dates. A measure's first and last dates come from the date selection, not from each video's or
channel's own facts, so a video or channel with no fact row on that date contributes nothing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from viewledger.functions.arithmetic import snapshot_delta, gain, safe_divide

# Mappings from measure name to source counter column.
CHANNEL_LATEST = {
    "count_subscriber_latest": "subscriber_count",
    "count_video_latest": "video_count",
    "count_view_latest": "view_count",
}
VIDEO_LATEST = {
    "count_like_latest": "video_like_count",
    "count_comment_latest": "video_comment_count",
}
# Daily video aggregates: the two video KPIs, plus the view total used by `view_per_video`.
VIDEO_TOTALS = {**VIDEO_LATEST, "views": "video_view_count"}
CHANNEL_GROWTH = {
    "view_per_day": "view_count",
    "subscriber_per_day": "subscriber_count",
    "video_per_day": "video_count",
}
# Deltas of the two video KPIs between consecutive dates.
VIDEO_GROWTH = {
    "like_per_day": "count_like_latest",
    "comment_per_day": "count_comment_latest",
}
MEASURES = (
    *CHANNEL_LATEST,
    *VIDEO_LATEST,
    "subscriber_per_day",
    "video_per_day",
    "view_per_day",
    "view_per_video",
)


def sum_counters(counters: Mapping[str, str]) -> list[Column]:
    """Return a sum expression for each counter column, aliased to its key in `counters`."""
    return [F.sum(counter).alias(name) for name, counter in counters.items()]


def with_growth(
    facts: DataFrame, key_columns: list[str], counters: Mapping[str, str]
) -> DataFrame:
    """Add `previous_date` and each counter's delta from the previous row with the same key.

    Apply filters first: the lag uses the previous *selected* row, regardless of the date gap. Each
    key has at most one row per day, so the window partition size is bounded by the number of dates.
    """
    date_window = Window.partitionBy(*key_columns).orderBy("d_date")
    deltas = {
        name: snapshot_delta(col(counter), lag(counter).over(date_window))
        for name, counter in counters.items()
    }
    return facts.withColumns(
        {"previous_date": lag("d_date").over(date_window), **deltas}
    )


def views_gained(is_first_date: Column, is_last_date: Column) -> Column:
    """Return an aggregate expression for total views on the last date minus those on the first."""
    views = col("video_view_count")
    return gain(
        F.sum(when(is_last_date, views)), F.sum(when(is_first_date, views))
    ).alias("views_gained")


def with_view_per_video(group_totals: DataFrame) -> DataFrame:
    """Add `view_per_video`, computed as `views_gained` divided by `video_count`."""
    ratio = safe_divide(col("views_gained"), col("video_count"))
    return group_totals.withColumn("view_per_video", ratio)
