"""DuckDB SQL for the expected output of the snapshot streaming jobs."""

from viewledger.plans.dashboard.growth_sql import CHANNEL_DAILY_GROWTH
from viewledger.plans.shared_sql import (
    EXPORT_DAY,
    LATEST_CHANNEL_FACTS,
    first_row_per_key,
    staged_columns,
)

STREAM_LAKE_TO_STAGING = f"""
SELECT {staged_columns("video_details")} FROM {first_row_per_key("video_details", "video_id, export_date")}
"""

STREAM_CHANNEL_GROWTH = f"""
SELECT channel_id, d_date AS last_date, previous_date, view_count, subscriber_count, video_count,
       view_per_day, subscriber_per_day, video_per_day
FROM {LATEST_CHANNEL_FACTS} JOIN ({CHANNEL_DAILY_GROWTH}) USING (channel_id, d_date)
"""

STREAM_PLAYLIST_HISTORY = f"""
WITH opening AS (
    SELECT playlist_id, {EXPORT_DAY} AS start_date, playlist_title
    FROM {first_row_per_key("playlist", "playlist_id, export_date")}
    WINDOW w AS (PARTITION BY playlist_id ORDER BY export_date)
    QUALIFY row_number() OVER w = 1 OR playlist_title IS DISTINCT FROM lag(playlist_title) OVER w)
SELECT *, lead(start_date) OVER (PARTITION BY playlist_id ORDER BY start_date) - 1 AS end_date,
       end_date IS NULL AS is_active
FROM opening
"""
