"""Forecast the views that each video gains in the coming week.

The baseline assumes a video keeps last week's view rate. A linear model, fitted across all videos
and days in log space, predicts the residual from that baseline: new videos slow down, for instance.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log1p,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from viewledger.entities import VIDEO_DETAILS
from viewledger.functions.casts import parse_utc_date
from viewledger.functions.dates import date_key_to_date
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models
from viewledger.sources.scratch import materialize
from viewledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

HORIZON_DAYS = 7
_FEATURE_COUNT = 5
# Regularizes the model towards the baseline with about the weight of one training example.
_RIDGE_PENALTY = 1.0
# Floating-point sums depend on task order. Rounding off that noise keeps predictions reproducible.
_WEIGHT_DECIMALS = 6


def forecast_video_views(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    held_out_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each video's view gain in the week after a cutoff, using the facts up to that date.

    By default the last week is held out, and the holdout error is logged and stored as
    `forecast_error`. With `held_out_days=0`, the forecast is for the coming week. A video needs
    a view count on the cutoff date and on at least one earlier day.
    """
    staging = open_staging(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    last_day = unix_date(date_key_to_date(F.max("export_date")))
    (cutoff,) = staging.days(VIDEO_DETAILS).agg(last_day - held_out_days).first()
    view_counts = _view_counts(models.video_facts(staging, "published_at"))

    examples = materialize(_build_examples(view_counts.filter(col("day") <= cutoff)))
    weights = _fit_ridge_weights(examples.dropna(subset="horizon"))

    horizon_counts = view_counts.filter(col("day") - HORIZON_DAYS == cutoff)
    actuals = horizon_counts.select("video_id", col("views").alias("later_views"))
    scoring_df = examples.filter(col("day") == cutoff).join(actuals, "video_id", "left")
    forecast = warehouse.replace_model(
        "forecast",
        scoring_df.select(
            "video_id",
            col("views").alias("cutoff_views"),
            (col("later_views") - col("views")).alias("actual_gain"),
            _predicted_gain(weights).alias("predicted_gain"),
        ),
    )
    holdout_error = warehouse.replace_model(
        "forecast_error", compute_holdout_error(forecast)
    )
    logger.info("Held-out week: %s videos, mean log error %s", *holdout_error.first())
    return forecast


def compute_holdout_error(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error in log space over videos whose actual gain is known."""
    abs_error = F.abs(_log_gain(col("predicted_gain")) - _log_gain(col("actual_gain")))
    return forecast.dropna(subset="actual_gain").agg(
        count("*").alias("video_count"), avg(abs_error).alias("mean_log_error")
    )


def _log_gain(views: Column) -> Column:
    return log1p(greatest(views, lit(0)))


def _view_counts(facts: DataFrame) -> DataFrame:
    """Return each video's non-null `views` by epoch `day`."""
    return facts.dropna(subset="video_view_count").select(
        "video_id",
        unix_date("d_date").alias("day"),
        col("video_view_count").alias("views"),
        parse_utc_date("published_at").alias("published"),
    )


def _build_examples(view_counts: DataFrame) -> DataFrame:
    """Build point-in-time features and a `next_pace` label for each count after a video's first.

    The label is measured up to the last count of the following week, or else to the next count.
    `horizon` is the number of days it spans, so even a short history yields training examples.
    """
    video_window = Window.partitionBy("video_id").orderBy("day")
    day = col("day")
    views = col("views")
    snapshot = struct("day", "views")
    windowed_df = view_counts.withColumns(
        {
            "previous": lag(snapshot).over(video_window),
            "week_ago": first(snapshot).over(
                video_window.rangeBetween(-HORIZON_DAYS, -1)
            ),
            "age": day
            - unix_date(last("published", ignorenulls=True).over(video_window)),
            "later": coalesce(
                last(snapshot).over(video_window.rangeBetween(1, HORIZON_DAYS)),
                lead(snapshot).over(video_window),
            ),
        }
    )

    def weekly_log_rate(reference: Column) -> Column:
        return _log_gain(
            (views - reference["views"]) / (day - reference["day"]) * HORIZON_DAYS
        )

    baseline = weekly_log_rate(coalesce("week_ago", "previous"))
    days_online = when(col("age") >= 0, col("age") + 1)
    momentum = weekly_log_rate(col("previous")) - baseline
    lifetime_rate_delta = coalesce(
        _log_gain(views / days_online * HORIZON_DAYS) - baseline, lit(0.0)
    )
    recency = coalesce(log1p(HORIZON_DAYS / days_online), lit(0.0))
    return windowed_df.dropna(subset="previous").select(
        "video_id",
        "day",
        "views",
        weekly_log_rate(col("later")).alias("next_pace"),
        (col("later.day") - day).alias("horizon"),
        baseline.alias("baseline"),
        array(lit(1.0), baseline, momentum, lifetime_rate_delta, recency).alias(
            "features"
        ),
    )


def _fit_ridge_weights(examples: DataFrame) -> list[float]:
    """Fit a ridge regression to the baseline residuals by solving the normal equations.

    An example's sample weight decreases the further its horizon is from a week.
    """
    horizon_ratio = col("horizon") / HORIZON_DAYS
    sample_weight = least(horizon_ratio, 1 / horizon_ratio)
    features = [col("features")[i] for i in range(_FEATURE_COUNT)]
    residual = col("next_pace") - col("baseline")
    product_sums = [
        F.sum(sample_weight * x * y) for x in features for y in [*features, residual]
    ]
    moments = np.reshape(
        examples.agg(*map(zeroifnull, product_sums)).first(), (_FEATURE_COUNT, -1)
    )
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(_FEATURE_COUNT), moments[:, -1]
    )
    return weights.round(_WEIGHT_DECIMALS).tolist()


def _predicted_gain(weights: Sequence[float]) -> Column:
    """Return the baseline plus the predicted residual, converted to views and clipped at zero."""
    terms = [col("features")[i] * weight for i, weight in enumerate(weights)]
    return greatest(expm1(sum(terms, col("baseline"))), lit(0.0))
