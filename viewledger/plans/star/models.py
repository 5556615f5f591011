"""Warehouse models: typed dimensions and facts derived from the staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, lit, month, when, year

from viewledger.entities import (
    ALL_VIDEOS,
    CHANNEL_COUNTERS,
    CHANNEL_OVERVIEW,
    PLAYLIST,
    VIDEO_COMMENTS,
    VIDEO_COUNTERS,
    VIDEO_DETAILS,
    VIDEO_PLAYLISTS,
)
from viewledger.functions.casts import counter, parse_utc_date, utc_time
from viewledger.functions.dates import (
    calendar_attributes,
    date_key_to_date,
    week_of_month,
)
from viewledger.functions.durations import duration_group
from viewledger.operators.joins import find_hot_keys, salted_join
from viewledger.plans.staging.tables import Staging

UNLISTED_PLAYLIST_TITLE = "Other"

_VIDEO_COLUMNS = [
    "video_id",
    "video_published_at",
    "video_title",
    "video_description",
    "video_duration",
    "playlist_id",
    "playlist_title",
]


def _build_facts(
    snapshots: DataFrame, key: str, counters: Sequence[str], *carried: str
) -> DataFrame:
    measures = [counter(name).alias(name) for name in counters]
    return snapshots.select(
        key, date_key_to_date("export_date").alias("d_date"), *measures, *carried
    )


def channel_facts(staging: Staging, *carried: str) -> DataFrame:
    """Return each channel's running totals per `d_date`, plus the `carried` staging columns."""
    return _build_facts(
        staging.table(CHANNEL_OVERVIEW), "channel_id", CHANNEL_COUNTERS, *carried
    )


def video_facts(staging: Staging, *carried: str) -> DataFrame:
    """Return each video's running totals per `d_date`, plus the `carried` staging columns."""
    return _build_facts(
        staging.table(VIDEO_DETAILS), "video_id", VIDEO_COUNTERS, *carried
    )


def comment_facts(staging: Staging) -> DataFrame:
    """Return each comment's latest version, with its version count and first crawl date."""
    versions = staging.rows(VIDEO_COMMENTS)
    version_stats = versions.groupBy("comment_id").agg(
        countDistinct("comment_updated_at").alias("version_count"),
        F.min(date_key_to_date("export_date")).alias("first_seen"),
    )
    current = staging.latest(VIDEO_COMMENTS).select(
        "comment_id",
        "channel_id",
        "video_id",
        "comment_author_channel_id",
        "comment_text_display",
        col("comment_like_count").cast("long"),
        col("comment_reply_count").cast("long"),
        utc_time("comment_published_at").alias("published_at"),
        utc_time("comment_updated_at").alias("updated_at"),
    )
    return current.join(version_stats, "comment_id")


def snapshot_dates(staging: Staging) -> DataFrame:
    """Return the dates on which any channel was crawled, with week of month, month and year."""
    dates = staging.days(CHANNEL_OVERVIEW).select(
        date_key_to_date("export_date").alias("d_date")
    )
    return dates.withColumns(
        {
            "week": week_of_month("d_date"),
            "month": month("d_date"),
            "year": year("d_date"),
        }
    )


def build_full_year_calendar(dates: DataFrame, step: str = "1 day") -> DataFrame:
    """Build a dense calendar over the years that `d_date` spans, with a zero-based `position`."""
    bounds = dates.selectExpr("year(min(d_date)) AS first", "year(max(d_date)) AS last")
    sequence_sql = (
        f"sequence(make_date(first, 1, 1), make_date(last, 12, 31), INTERVAL {step})"
    )
    date_spine = bounds.selectExpr(f"posexplode({sequence_sql}) AS (position, d_date)")
    return date_spine.withColumns(calendar_attributes("d_date"))


def _select_channel_attributes(snapshots: DataFrame) -> DataFrame:
    publish_date = parse_utc_date("published_at").alias("published_at")
    return snapshots.select(
        "channel_id", "channel_name", "description", publish_date, "country"
    )


def channel_variants(staging: Staging) -> DataFrame:
    """Return each channel's distinct attribute combinations across all snapshots."""
    return _select_channel_attributes(staging.table(CHANNEL_OVERVIEW)).distinct()


def current_channels(staging: Staging) -> DataFrame:
    """Return each channel's attributes from its latest snapshot."""
    return _select_channel_attributes(staging.latest(CHANNEL_OVERVIEW))


def uploads(staging: Staging) -> DataFrame:
    """Return each upload's attributes and curated playlist, falling back to its uploads playlist.

    One playlist may hold a large share of all videos, so the title join is salted to handle skew.
    """
    curated = staging.table(VIDEO_PLAYLISTS).selectExpr(
        "video_id", "playlist_id AS curated_id"
    )
    with_curated = staging.table(ALL_VIDEOS).join(curated, "video_id", "left")
    videos = with_curated.select(
        "video_id",
        parse_utc_date("video_published_at").alias("video_published_at"),
        "video_title",
        "video_description",
        coalesce("curated_id", "playlist_id").alias("playlist_id"),
    )
    titles = staging.table(PLAYLIST).selectExpr(
        "playlist_id", "playlist_title", "true AS listed"
    )
    playlist_entries = staging.rows(ALL_VIDEOS).unionByName(
        staging.rows(VIDEO_PLAYLISTS)
    )
    hot_keys = find_hot_keys(playlist_entries, ["playlist_id"])
    joined = salted_join(
        videos, titles, ["playlist_id"], "left", spread_by=["video_id"], hot=hot_keys
    )
    # Only unmatched playlists get the default title; a matched playlist keeps even a null title.
    title = when(col("listed"), col("playlist_title")).otherwise(
        UNLISTED_PLAYLIST_TITLE
    )
    return joined.withColumn("playlist_title", title).drop("listed")


def _select_durations(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("video_id", col("video_duration").cast("long"))


def all_durations(staging: Staging) -> DataFrame:
    """Return each video's distinct durations across all snapshots."""
    return _select_durations(staging.table(VIDEO_DETAILS)).distinct()


def current_durations(staging: Staging) -> DataFrame:
    """Return the duration from the latest snapshot of each video that has one."""
    return _select_durations(staging.latest(VIDEO_DETAILS))


def upload_ids(staging: Staging) -> DataFrame:
    """Return the distinct `video_id` values in the video dimension."""
    return staging.rows(ALL_VIDEOS).select("video_id").dropna().distinct()


def video_variants(staging: Staging) -> DataFrame:
    """Return one row per upload and distinct duration."""
    return (
        uploads(staging)
        .join(all_durations(staging), "video_id", "left")
        .select(_VIDEO_COLUMNS)
    )


def current_videos(staging: Staging) -> DataFrame:
    """Return one row per upload, with its latest duration and `duration_group`."""
    videos = uploads(staging).join(current_durations(staging), "video_id", "left")
    return videos.select(
        *_VIDEO_COLUMNS, duration_group("video_duration").alias("duration_group")
    )


def videos_with_publish_date(staging: Staging) -> DataFrame:
    """Return each upload's publish date, latest duration and `duration_group`, but no playlist."""
    publish_date = parse_utc_date("video_published_at").alias("video_published_at")
    videos = staging.table(ALL_VIDEOS).select("video_id", publish_date)
    with_durations = videos.join(current_durations(staging), "video_id", "left")
    return with_durations.withColumn("duration_group", duration_group("video_duration"))


def video_duration_groups(staging: Staging) -> DataFrame:
    """Return the `duration_group` of each video with facts, or null if not in the dimension."""
    dim_keys = upload_ids(staging).withColumn("listed", lit(True))
    group = when(col("listed"), duration_group("video_duration")).alias(
        "duration_group"
    )
    return (
        current_durations(staging)
        .join(dim_keys, "video_id", "left")
        .select("video_id", group)
    )
