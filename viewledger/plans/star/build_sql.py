"""DuckDB SQL for the star schema tables and data test results."""

from viewledger.plans.shared_sql import (
    CHANNEL_FACTS,
    COMMENTS,
    DATES,
    DURATION_GROUP,
    EXPORT_DAY,
    LATEST_VIDEO_FACTS,
    UPLOADS,
    VIDEO_FACTS,
    union_all,
    utc_time,
)

DIM_CHANNEL = f"""
SELECT channel_id, channel_name, description, {utc_time("published_at")}::DATE AS published_at,
       country
FROM {CHANNEL_FACTS} GROUP BY ALL
"""

DIM_DATE = f"SELECT * FROM {DATES}"

DIM_VIDEO = f"""
SELECT DISTINCT video_id, video_published_at, v.video_title, v.video_description, video_duration,
       playlist_id, playlist_title
FROM {UPLOADS} v LEFT JOIN {VIDEO_FACTS} USING (video_id)
"""

DIM_VIDEO_LATEST = f"""
SELECT video_id, video_published_at, v.video_title, v.video_description, video_duration,
       playlist_id, playlist_title, {DURATION_GROUP} AS duration_group
FROM {UPLOADS} v LEFT JOIN {LATEST_VIDEO_FACTS} USING (video_id)
"""

FACT_CHANNEL_OVERVIEW = f"""
SELECT channel_id, d_date, view_count, subscriber_count, video_count FROM {CHANNEL_FACTS}
"""

FACT_VIDEO_DETAIL = f"""
SELECT video_id, d_date, video_view_count, video_like_count, video_comment_count FROM {VIDEO_FACTS}
"""

FACT_COMMENT = f"""
SELECT comment_id, channel_id, video_id, comment_author_channel_id, comment_text_display,
       comment_like_count, comment_reply_count, {utc_time("comment_published_at")} AS published_at,
       {utc_time("comment_updated_at")} AS updated_at, version_count, first_seen
FROM {COMMENTS}
JOIN (SELECT comment_id, count(DISTINCT comment_updated_at) AS version_count,
             min({EXPORT_DAY}) AS first_seen
      FROM video_comments GROUP BY 1) USING (comment_id)
"""

_KEY_TESTS = union_all(
    f"""
SELECT '{model}', '{key}', unnest(['unique', 'not_null']),
       unnest([count({key}) FILTER (n > 1), coalesce(sum(n) FILTER ({key} IS NULL), 0)]),
       coalesce(sum(n), 0)
FROM (SELECT {key}, count(*) AS n FROM {model} GROUP BY 1)"""
    for model, key in (
        ("dim_channel", "channel_id"),
        ("dim_date", "d_date"),
        ("dim_video", "video_id"),
    )
)

_RELATIONSHIP_TESTS = union_all(
    f"""
SELECT '{model}', '{key}', 'relationships',
       count(*) FILTER ({key} NOT IN (SELECT {key} FROM {dimension})), count(*)
FROM {model}"""
    for model, key, dimension in (
        ("fact_channel_overview", "d_date", "dim_date"),
        ("fact_channel_overview", "channel_id", "dim_channel"),
        ("fact_video_detail", "d_date", "dim_date"),
        ("fact_video_detail", "video_id", "dim_video"),
    )
)

BUILD_STAR_SCHEMA = f"""
WITH dim_channel AS ({DIM_CHANNEL}), dim_date AS ({DIM_DATE}), dim_video AS ({DIM_VIDEO}),
     fact_channel_overview AS ({FACT_CHANNEL_OVERVIEW}), fact_video_detail AS ({FACT_VIDEO_DETAIL}),
     tests (model, column_name, test_name, failures, model_rows) AS (
         {_KEY_TESTS} UNION ALL {_RELATIONSHIP_TESTS})
SELECT model, column_name, test_name, failures::BIGINT AS failures, failures = 0 AS passed,
       model_rows::BIGINT AS model_rows
FROM tests
"""
