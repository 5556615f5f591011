"""DuckDB SQL for the key, referential integrity and cast checks."""

from viewledger.plans.shared_sql import (
    CHANNEL_FACTS,
    COMMENTS,
    LATEST_PLAYLIST_ENTRIES,
    PAYLOAD_COLUMNS,
    REPLIES,
    VIDEO_FACTS,
    counter,
    union_all,
    utc_time,
)
from viewledger.plans.star.build_sql import DIM_CHANNEL, DIM_VIDEO

CHECK_UNIQUE = f"""
SELECT model, key_value, count(*) AS row_count
FROM (SELECT 'dim_channel' AS model, channel_id AS key_value FROM ({DIM_CHANNEL})
      UNION ALL SELECT 'dim_video', video_id FROM ({DIM_VIDEO}))
GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_NOT_NULL = union_all(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_rows,
       count(*) FILTER ({column}::VARCHAR = '') AS empty_rows,
       count(*) FILTER ({column}::VARCHAR = 'N/A') AS placeholder_rows, null_rows = 0 AS passed
FROM {table}"""
    for table, columns in PAYLOAD_COLUMNS.items()
    for column in columns.split(", ")
)

CHECK_RELATIONSHIPS = union_all(
    f"""
SELECT '{name}' AS check_name, child.{foreign_key} AS missing_value, count(*) AS orphan_rows
FROM {child} child ANTI JOIN {parent} parent ON parent.{parent_key} = child.{foreign_key} GROUP BY 2"""
    for name, child, foreign_key, parent, parent_key in (
        ("fact_date", VIDEO_FACTS, "export_date", "channel_overview", "export_date"),
        ("fact_video", VIDEO_FACTS, "video_id", "all_videos", "video_id"),
        (
            "entry_playlist",
            LATEST_PLAYLIST_ENTRIES,
            "playlist_id",
            "playlist",
            "playlist_id",
        ),
        ("comment_video", COMMENTS, "video_id", "all_videos", "video_id"),
        ("reply_parent", REPLIES, "comment_id_parrent", "video_comments", "comment_id"),
    )
)

CHECK_PRIMARY_KEY = union_all(
    f"""
SELECT '{table}' AS table_name, export_date, {columns.partition(",")[0]} AS key_value,
       if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem, count(*) AS row_count,
       count(DISTINCT row({columns})) AS distinct_payloads
FROM {table} GROUP BY 2, 3 HAVING key_value IS NULL OR row_count > 1"""
    for table, columns in PAYLOAD_COLUMNS.items()
)

CHECK_ONE_TO_ONE = f"""
SELECT d_date, count(*) AS fact_rows, min(channel_id) AS first_channel_id,
       max(channel_id) AS last_channel_id
FROM {CHANNEL_FACTS} GROUP BY 1 HAVING count(*) > 1
"""

CHECK_CASTS = union_all(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value,
       '{target_type}' AS target_type, count(*) AS row_count,
       min(export_date) AS first_export_date, max(export_date) AS last_export_date
FROM {table} WHERE {column} IS NOT NULL AND {cast_fn(column)} IS NULL GROUP BY {column}"""
    for table, column, target_type, cast_fn in (
        ("channel_overview", "view_count", "integer", counter),
        ("channel_overview", "subscriber_count", "integer", counter),
        ("channel_overview", "video_count", "integer", counter),
        ("video_details", "video_view_count", "integer", counter),
        ("video_details", "video_like_count", "integer", counter),
        ("video_details", "video_comment_count", "integer", counter),
        ("channel_overview", "published_at", "date", utc_time),
        ("all_videos", "video_published_at", "date", utc_time),
    )
)
