"""Dashboard KPI cards: counter values as of the latest selected date.

Facts are aggregated to one row per date before any comparison across dates. The unpartitioned
window in this module runs over those rows, so its size is bounded by the number of dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    first,
    lit,
    max_by,
    min_by,
    when,
)

from viewledger.entities import CHANNEL_OVERVIEW
from viewledger.functions.arithmetic import gain, safe_divide
from viewledger.functions.casts import counter
from viewledger.functions.dates import calendar_attributes, date_key_to_date
from viewledger.operators.joins import broadcast_join_days, union_all
from viewledger.plans.dashboard.measures import (
    CHANNEL_GROWTH,
    CHANNEL_LATEST,
    MEASURES,
    VIDEO_LATEST,
    VIDEO_TOTALS,
    sum_counters,
    with_growth,
)
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models
from viewledger.plans.star.build import Star, open_star
from viewledger.sources.warehouse import Warehouse

_DATE_LEVELS = {
    "year": "year",
    "quarter": "quarter_no",
    "month": "month_no",
    "day": "day",
}


def daily_measures(star: Star) -> DataFrame:
    """Compute the nine measures as of each date, using all dates up to and including it."""
    growth = with_growth(star["fact_channel_overview"], ["channel_id"], CHANNEL_GROWTH)
    channel_totals = growth.groupBy("d_date").agg(
        *sum_counters(CHANNEL_LATEST),
        *(F.sum(name).alias(name) for name in CHANNEL_GROWTH),
    )
    video_facts = broadcast_join_days(
        star["fact_video_detail"], star["dim_date"], "d_date", "left_semi"
    )
    video_totals = video_facts.groupBy("d_date").agg(*sum_counters(VIDEO_TOTALS))
    # Counting each video on its first date turns a running distinct count into a running sum.
    first_dates = video_facts.groupBy("video_id").agg(F.min("d_date").alias("d_date"))
    new_video_counts = first_dates.groupBy("d_date").agg(count("*").alias("debuts"))

    daily = broadcast_join_days(
        broadcast_join_days(channel_totals, video_totals, "d_date", "left"),
        new_video_counts,
        "d_date",
        "left",
    )
    cumulative_window = Window.orderBy("d_date")
    view_gain = gain(col("views"), first("views").over(cumulative_window))
    gain_per_video = safe_divide(view_gain, F.sum("debuts").over(cumulative_window))
    return daily.withColumn("view_per_video", gain_per_video).select(
        "d_date", *MEASURES
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the nine measures for every snapshot date and overwrite the `daily_measures` table.

    The persisted date dimension and fact tables are read by name. If `data_dir` is a crawl folder,
    they are materialized first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table_names = ["dim_date", "fact_channel_overview", "fact_video_detail"]
    star = open_star(data_dir, warehouse, table_names)
    return warehouse.replace_model("daily_measures", daily_measures(star))


def latest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline KPIs: subscribers, videos, views, likes and comments.

    Only the latest channel snapshot date is read. Values are not forward-filled for channels or
    videos with no snapshot on that date.
    """
    staging = open_staging(spark, data_dir)
    facts = union_all(
        [
            models.channel_facts(staging, "export_date"),
            models.video_facts(staging, "export_date"),
        ]
    )
    latest_facts = facts.filter(
        col("export_date") == staging.last_day(CHANNEL_OVERVIEW)
    )
    return latest_facts.agg(
        F.max("d_date").alias("last_date"), *sum_counters(CHANNEL_LATEST | VIDEO_LATEST)
    )


def latest_counters_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's KPIs as of its own latest snapshot date.

    `days_behind` is the lag between that date and the latest date across all channels, which
    identifies channels that are no longer crawled.
    """
    staging = open_staging(spark, data_dir)
    latest_export_date = staging.last_day(CHANNEL_OVERVIEW)
    channels = staging.latest(CHANNEL_OVERVIEW).withColumn("newest", latest_export_date)
    last_date = date_key_to_date("export_date")
    return channels.select(
        "channel_id",
        "channel_name",
        "country",
        last_date.alias("last_date"),
        datediff(date_key_to_date("newest"), last_date).alias("days_behind"),
        *(counter(source).alias(name) for name, source in CHANNEL_LATEST.items()),
    )


def cross_filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video KPIs displayed when each channel is selected in a slicer.

    The star schema has no relationship between videos and channels. The slicer only filters dates
    to those in the channel's facts, so videos from all channels are included on those dates.
    """
    staging = open_staging(spark, data_dir)
    facts = models.video_facts(staging)
    daily = facts.groupBy("d_date").agg(
        count("*").alias("fact_rows"), *sum_counters(VIDEO_TOTALS)
    )
    snapshot_date = date_key_to_date("export_date").alias("d_date")
    channel_dates = (
        staging.rows(CHANNEL_OVERVIEW).select("channel_id", snapshot_date).distinct()
    )
    joined = broadcast_join_days(channel_dates, daily, "d_date", "left")
    return joined.groupBy("channel_id").agg(
        count("*").alias("date_count"),
        F.min("d_date").alias("first_date"),
        F.max("d_date").alias("last_date"),
        coalesce(F.sum("fact_rows"), lit(0)).alias("video_fact_rows"),
        *(max_by(name, "d_date").alias(name) for name in VIDEO_LATEST),
        gain(max_by("views", "d_date"), min_by("views", "d_date")).alias(
            "views_gained"
        ),
    )


def date_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the five KPIs by year, quarter, month and day in a single table.

    Cumulative counters are not additive across dates. Each period reports the values from its
    latest date, so a parent period equals its last child.
    """
    staging = open_staging(spark, data_dir)
    channel_totals = (
        models.channel_facts(staging)
        .groupBy("d_date")
        .agg(*sum_counters(CHANNEL_LATEST))
    )
    video_totals = (
        models.video_facts(staging).groupBy("d_date").agg(*sum_counters(VIDEO_LATEST))
    )
    daily = broadcast_join_days(
        channel_totals, video_totals, "d_date", "left"
    ).withColumns(calendar_attributes("d_date"))
    periods = daily.rollup(*_DATE_LEVELS.values()).agg(
        count("*").alias("date_count"),
        F.max("d_date").alias("last_date"),
        *(max_by(name, "d_date").alias(name) for name in CHANNEL_LATEST | VIDEO_LATEST),
    )
    level_labels = [
        when(col(column).isNotNull(), level) for level, column in _DATE_LEVELS.items()
    ]
    return periods.select(
        coalesce(*reversed(level_labels), lit("total")).alias("level_name"), "*"
    )
