"""Segment videos by reach and engagement."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from viewledger.entities import VIDEO_COUNTERS, VIDEO_DETAILS
from viewledger.functions.casts import counter
from viewledger.plans.staging.tables import open_staging
from viewledger.session import map_concurrently
from viewledger.sources.scratch import materialize

_FEATURES = ("log_views", "log_like_rate", "log_comment_rate")
_SEEDS = (1, 2, 3)
_POINTS_PER_TASK = 20_000


def segment_videos(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster videos into segments of similar reach and engagement using k-means.

    The features are the logarithms of views, likes per view and comments per view in a video's
    latest snapshot, which must have all three counters. Segments are numbered from 0 in ascending
    order of views and are deterministic across reruns.
    """
    views, likes, comments = map(counter, VIDEO_COUNTERS)
    features = (log(views), log((likes + 1) / views), log((comments + 1) / views))
    latest_df = open_staging(spark, data_dir).latest(VIDEO_DETAILS)
    valid_df = latest_df.filter((views > 0) & likes.isNotNull() & comments.isNotNull())
    videos = materialize(
        valid_df.select("video_id", *features).toDF("video_id", *_FEATURES)
    )
    return _cluster_videos(videos, num_segments)


def _cluster_videos(videos: DataFrame, num_segments: int) -> DataFrame:
    """Standardize the features and assign segments using the best of several k-means runs."""
    feature_stats = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in _FEATURES
    ]
    count, *moments = videos.agg(F.count("*"), *feature_stats).first()
    if count == 0:
        return videos.withColumn("segment_no", lit(0))
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, moments)
    ]
    features_df = videos.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    # Initialization samples by row position, so make the layout depend on the data, not cluster size.
    repartitioned_df = features_df.repartition(
        math.ceil(count / _POINTS_PER_TASK), "video_id"
    )
    training_df = repartitioned_df.sortWithinPartitions("video_id").select("features")
    # The default solver fails on fewer distinct points than segments; the row solver does not.
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.01, solver="row") for seed in _SEEDS
    ]
    models = map_concurrently(
        videos.sparkSession, lambda estimator: estimator.fit(training_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_numbers = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_numbers, col("prediction")).alias("segment_no")
    return best_model.transform(features_df).select("video_id", *_FEATURES, segment)
