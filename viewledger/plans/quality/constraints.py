"""Reports on key, referential integrity and cast violations. An empty result is a pass.

The star schema tests only count failures; these reports identify them. On a crawl folder they read
all raw rows, including duplicates. On a warehouse they read the staged rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from viewledger.entities import (
    ALL_VIDEOS,
    CHANNEL_COUNTERS,
    CHANNEL_OVERVIEW,
    ENTITIES,
    NOT_AVAILABLE,
    PLAYLIST,
    VIDEO_COMMENTS,
    VIDEO_COUNTERS,
    VIDEO_DETAILS,
    VIDEO_PLAYLISTS,
    VIDEO_REPLIES,
)
from viewledger.functions.casts import counter, utc_time
from viewledger.functions.dates import date_key_to_date
from viewledger.operators import checks
from viewledger.operators.joins import union_all, union_labelled
from viewledger.plans.staging.tables import open_staging
from viewledger.plans.star import models

# Staged string columns that the models cast, as (entity, target type, cast function, columns).
_CASTS = (
    (CHANNEL_OVERVIEW, "integer", counter, CHANNEL_COUNTERS),
    (VIDEO_DETAILS, "integer", counter, VIDEO_COUNTERS),
    (CHANNEL_OVERVIEW, "date", utc_time, ["published_at"]),
    (ALL_VIDEOS, "date", utc_time, ["video_published_at"]),
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys, which would fan out fact rows in a join.

    Duplicates come from channels whose attributes changed and videos whose duration changed.
    """
    staging = open_staging(spark, data_dir)
    durations = models.all_durations(staging).join(
        models.upload_ids(staging), "video_id"
    )
    duplicates = {
        "dim_channel": checks.find_duplicate_values(
            models.channel_variants(staging), "channel_id"
        ),
        "dim_video": checks.find_duplicate_values(durations, "video_id"),
    }
    return union_labelled(duplicates, "model").withColumnRenamed("value", "key_value")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and `N/A` values of every payload column, in one scan per table.

    Only nulls fail the check. The other two counts show what a plain not-null test would miss.
    """
    staging = open_staging(spark, data_dir)
    profiles = {}
    for entity in ENTITIES:
        payload = staging.rows(entity).select(entity.payload)
        profiles[entity.name] = checks.profile_missing_values(payload, NOT_AVAILABLE)
    return union_labelled(profiles, "table_name").withColumn(
        "passed", col("null_rows") == 0
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date, video, playlist and comment foreign keys that have no parent row.

    `orphan_rows` counts the facts, playlist entries, comments or replies referencing each value.
    """
    staging = open_staging(spark, data_dir)
    facts = staging.rows(VIDEO_DETAILS).select(*VIDEO_DETAILS.key).distinct()
    entries = staging.table(VIDEO_PLAYLISTS)
    comments = staging.latest(VIDEO_COMMENTS)
    replies = staging.latest(VIDEO_REPLIES)
    relationships = {
        "fact_date": (facts, "export_date", CHANNEL_OVERVIEW, "export_date"),
        "fact_video": (facts, "video_id", ALL_VIDEOS, "video_id"),
        "entry_playlist": (entries, "playlist_id", PLAYLIST, "playlist_id"),
        "comment_video": (comments, "video_id", ALL_VIDEOS, "video_id"),
        "reply_parent": (replies, "comment_id_parrent", VIDEO_COMMENTS, "comment_id"),
    }
    orphans = {
        name: checks.find_orphan_values(
            child_df, foreign_key, staging.rows(parent), parent_key
        )
        for name, (child_df, foreign_key, parent, parent_key) in relationships.items()
    }
    return union_labelled(orphans, "check_name").withColumnsRenamed(
        {"value": "missing_value", "row_count": "orphan_rows"}
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that are null or duplicated within a table's daily extract.

    A `distinct_payloads` of 1 means harmless exact duplicates; more means that the load has to
    choose between conflicting rows.
    """
    staging = open_staging(spark, data_dir)
    violations = {}
    for entity in ENTITIES:
        df = staging.rows(entity).withColumnRenamed(entity.id, "key_value")
        non_key_cols = [name for name in entity.payload if name != entity.id]
        violations[entity.name] = checks.find_key_violations(
            df, ["export_date", "key_value"], non_key_cols
        )
    return union_labelled(violations, "table_name")


def check_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that have more than one channel fact row.

    A single-channel dashboard defines a one-to-one relationship between dates and facts, so it
    fails to load these dates.
    """
    channels = open_staging(spark, data_dir).rows(CHANNEL_OVERVIEW)
    facts = channels.select(*CHANNEL_OVERVIEW.key).distinct()
    daily_counts = facts.groupBy(date_key_to_date("export_date").alias("d_date")).agg(
        count("*").alias("fact_rows"),
        F.min("channel_id").alias("first_channel_id"),
        F.max("channel_id").alias("last_channel_id"),
    )
    return daily_counts.filter(col("fact_rows") > 1)


def check_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strings that cannot be cast to a number or date, with their crawl date range.

    The models silently cast these values to null, so this report surfaces them.
    """
    staging = open_staging(spark, data_dir)
    failures = []
    for entity, target_type, cast_fn, columns in _CASTS:
        casts = {name: cast_fn(name) for name in columns}
        labels = {"table_name": lit(entity.name), "target_type": lit(target_type)}
        failed_casts = checks.find_failed_casts(
            staging.rows(entity), casts, "export_date"
        )
        failures.append(failed_casts.withColumns(labels))
    by_value = union_all(failures).groupBy(
        "table_name", "column_name", "bad_value", "target_type"
    )
    return by_value.agg(
        count("*").alias("row_count"),
        F.min("export_date").alias("first_export_date"),
        F.max("export_date").alias("last_export_date"),
    )
