"""Approximate reports based on sketches. Each task shuffles one bounded-size sketch per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    xxhash64,
)

from viewledger.entities import VIDEO_COMMENTS
from viewledger.functions.casts import parse_utc_date
from viewledger.functions.durations import duration_group
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2_000
# Tracking this many items keeps the error in a video's share below 0.05%.
_TRACKED_VIDEOS = 10_000
# Halfway between a share that must be reported (1%) and one that must not (0.5%).
_DOMINANT_SHARE = 0.0075

_VIEW_QUANTILES = {"views_p50": 0.5, "views_p90": 0.9, "views_p99": 0.99}


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commenters per channel and month, per channel, and overall.

    The totals merge the monthly sketches, which avoids double-counting authors and a second scan.
    """
    comments = open_staging(spark, data_dir).rows(VIDEO_COMMENTS)
    month = trunc(parse_utc_date("comment_updated_at"), "month").alias("month_start")
    # Hash the ids so that empty strings are counted; the sketch would otherwise ignore them.
    author_sketch = hll_sketch_agg(
        xxhash64("comment_author_channel_id"), _DISTINCT_PRECISION
    )
    comments_with_author = comments.dropna(subset="comment_author_channel_id")
    monthly_sketches = comments_with_author.groupBy("channel_id", month).agg(
        count("*").alias("rows"), author_sketch.alias("authors")
    )
    return monthly_sketches.rollup("channel_id", "month_start").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of views per day and duration group.

    Unlike the mean, quantiles are robust to viral outliers. The sketch stores 64-bit integers, so
    each estimate is an observed view count.
    """
    facts = models.video_facts(open_staging(spark, data_dir), "video_duration")
    duration_bucket = duration_group("video_duration").alias("duration_group")
    facts_with_views = facts.dropna(subset="video_view_count")
    sketches = facts_with_views.groupBy("d_date", duration_bucket).agg(
        count("*").alias("video_count"),
        kll_sketch_agg_bigint("video_view_count", _QUANTILE_SKETCH_SIZE).alias("views"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("views", lit(rank))
        for name, rank in _VIEW_QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("views")


def approx_most_commented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter videos that consume the most requests in each daily comment crawl.

    Every video with 1% or more of the day's rows is reported, and none with less than 0.5%.
    """
    top_k = int(1 / _DOMINANT_SHARE) + 1
    comments = open_staging(spark, data_dir).rows(VIDEO_COMMENTS)
    daily_stats = comments.groupBy("export_date").agg(
        count("*").alias("day_rows"),
        expr(f"approx_top_k(video_id, {top_k}, {_TRACKED_VIDEOS})").alias("frequent"),
    )
    candidates = daily_stats.select("export_date", "day_rows", inline("frequent"))
    heavy_hitters = candidates.filter(col("count") >= _DOMINANT_SHARE * col("day_rows"))
    return heavy_hitters.selectExpr(
        "export_date", "item AS video_id", "day_rows", "count AS approx_rows"
    )
