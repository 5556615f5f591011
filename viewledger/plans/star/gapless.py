"""Gap-filled daily video facts, so that totals do not dip on days with a missed crawl."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    call_function,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    get,
    isnotnull,
    isnull,
    last,
    lead,
    sequence,
    struct,
    when,
)

from viewledger.entities import VIDEO_COUNTERS
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models
from viewledger.sources.warehouse import Warehouse


def fill_snapshot_gaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `fact_video_daily` with a row per day from each video's first to last snapshot.

    Missing or unparseable counters are linearly interpolated between the nearest known values and
    rounded down. They stay null if either side has no known value. Known values are never changed.
    `has_snapshot` and `filled_counters` distinguish crawled data from interpolated data.
    """
    facts = models.video_facts(open_staging(spark, data_dir))
    # Each video has one row per day, so window partition size is bounded by the number of days.
    by_video = Window.partitionBy("video_id")
    day = col("d_date")
    asc_window = by_video.orderBy(day)
    desc_window = by_video.orderBy(day.desc())
    end_date = coalesce(date_sub(lead(day).over(asc_window), 1), day)
    has_snapshot = col("calendar_day") == day
    daily_facts = (
        facts.withColumn("until", end_date)
        .withColumn("calendar_day", explode(sequence(day, "until")))
        .select(
            "video_id",
            col("calendar_day").alias("d_date"),
            has_snapshot.alias("has_snapshot"),
            *(when(has_snapshot, col(name)).alias(name) for name in VIDEO_COUNTERS),
        )
    )

    def interpolate(name: str) -> Column:
        point = when(isnotnull(name), struct(day, col(name).alias("value")))
        before, after = (
            last(point, True).over(window) for window in (asc_window, desc_window)
        )
        return when(isnull(name), _interpolate_linear(before, after, day))

    interpolated = daily_facts.withColumn(
        "estimates", array(*map(interpolate, VIDEO_COUNTERS))
    )
    fill_exprs = {
        name: coalesce(name, get("estimates", i))
        for i, name in enumerate(VIDEO_COUNTERS)
    }
    fill_exprs["filled_counters"] = array_size(array_compact("estimates"))
    filled = interpolated.withColumns(fill_exprs).drop("estimates")
    return Warehouse(spark, warehouse_dir).replace_model("fact_video_daily", filled)


def _interpolate_linear(before: Column, after: Column, day: Column) -> Column:
    """Interpolate between two points in decimals, as 18 digits times a gap can overflow a long."""
    days_since = datediff(day, before["d_date"])
    days_until = datediff(after["d_date"], day)
    start, end = (point["value"].cast("decimal(20)") for point in (before, after))
    return call_function(
        "div", start * days_until + end * days_since, days_since + days_until
    )
