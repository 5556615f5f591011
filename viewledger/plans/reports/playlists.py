"""Reports on video membership in curated playlists.

These read from the lake because staging retains only one playlist per video.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from viewledger.entities import VIDEO_PLAYLISTS
from viewledger.functions.dates import date_key_to_date
from viewledger.operators.graphs.components import connected_components
from viewledger.operators.joins import find_hot_keys, salted_join
from viewledger.sources.scratch import materialize
from viewledger.sources.warehouse import open_lake


def playlist_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each video's playlist memberships with their first and last seen dates.

    This is the many-to-many bridge table that the video dimension lacks. A membership `is_current`
    if it appears in that playlist's latest crawl, even if the playlist is no longer crawled.
    """
    raw_entries = open_lake(spark, data_dir).landed(VIDEO_PLAYLISTS)
    day = date_key_to_date("export_date")
    # Keep entries with a null video id here, since they still record the playlist's crawl dates.
    entries = raw_entries.groupBy("playlist_id", "video_id").agg(
        F.min(day).alias("first_seen"), F.max(day).alias("last_seen")
    )
    playlists = entries.groupBy("playlist_id").agg(
        F.max("last_seen").alias("last_crawled"), count("*").alias("size")
    )
    videos = entries.dropna(subset="video_id")
    hot_keys = find_hot_keys(playlists, ["playlist_id"], counted_in="size")
    joined = salted_join(
        videos, playlists, ["playlist_id"], spread_by=["video_id"], hot=hot_keys
    )
    is_current = col("last_seen") == col("last_crawled")
    return joined.select(*entries.columns, is_current.alias("is_current"))


def playlist_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster playlists into connected components linked by shared videos.

    Returns each playlist with its cluster's id (the minimum playlist id), playlist count and
    video count.
    """
    raw_entries = open_lake(spark, data_dir).landed(VIDEO_PLAYLISTS)
    entries = materialize(raw_entries.select("playlist_id", "video_id").distinct())
    # Linking a video's playlists to their minimum id (the anchor) gives the same components as
    # linking every pair.
    anchors = (
        entries.dropna().groupBy("video_id").agg(F.min("playlist_id").alias("anchor"))
    )
    edges = salted_join(entries, anchors, ["video_id"], spread_by=["playlist_id"])
    components = connected_components(
        edges.select("playlist_id", "anchor").toDF("a", "b")
    )

    # Count each video only in its anchor playlist to avoid double-counting within a cluster.
    video_counts = anchors.groupBy(col("anchor").alias("playlist_id")).count()
    playlists = materialize(
        entries.select("playlist_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "playlist_id"), "playlist_id", "left"
        )
        .join(video_counts, "playlist_id", "left")
        .withColumn("component", coalesce("component", "playlist_id"))
    )
    clusters = playlists.groupBy("component").agg(
        F.min("playlist_id").alias("cluster_id"),
        count("*").alias("cluster_playlists"),
        coalesce(F.sum("count"), lit(0)).alias("cluster_videos"),
    )
    joined = salted_join(playlists, clusters, ["component"], spread_by=["playlist_id"])
    return joined.drop("component", "count")
