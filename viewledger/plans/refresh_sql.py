"""DuckDB SQL for the daily warehouse refresh summary."""

from viewledger.plans.shared_sql import counter, first_row_per_key
from viewledger.plans.staging import ingest_sql

REFRESH_WAREHOUSE = f"""
WITH channels AS ({ingest_sql.INGEST_CHANNEL_OVERVIEW}),
     uploads AS ({ingest_sql.INGEST_ALL_VIDEOS}),
     details AS ({ingest_sql.INGEST_VIDEO_DETAILS}),
     staged (table_name, row_count) AS (
         SELECT 'channel_overview', count(*) FROM channels
         UNION ALL SELECT 'all_videos', count(*) FROM uploads
         UNION ALL SELECT 'video_details', count(*) FROM details
         UNION ALL SELECT 'playlist', count(*) FROM ({ingest_sql.INGEST_PLAYLISTS})
         UNION ALL SELECT 'video_playlists', count(*) FROM ({ingest_sql.INGEST_VIDEO_PLAYLISTS})
         UNION ALL SELECT 'video_comments', count(*) FROM ({ingest_sql.INGEST_VIDEO_COMMENTS})
         UNION ALL SELECT 'video_replies', count(*) FROM ({ingest_sql.INGEST_VIDEO_REPLIES}))
SELECT table_name, 'staging' AS layer, row_count, NULL::BIGINT AS total, NULL::BIGINT AS failures
FROM staged
UNION ALL SELECT 'dim_channel', 'dw', count(DISTINCT channel_id), NULL, 0 FROM channels
UNION ALL SELECT 'dim_date', 'dw', count(DISTINCT export_date), NULL, 0 FROM channels
UNION ALL
SELECT 'dim_video', 'dw', count(*), sum(video_duration::BIGINT)::BIGINT, 0
FROM uploads LEFT JOIN {first_row_per_key("details", "video_id", "export_date DESC")} USING (video_id)
UNION ALL
SELECT 'fact_channel_overview', 'dw', count(*), sum({counter("view_count")})::BIGINT, 0
FROM channels
UNION ALL
SELECT 'fact_video_detail', 'dw', count(*), sum({counter("video_view_count")})::BIGINT,
       count(*) FILTER (export_date NOT IN (SELECT export_date FROM channels))
       + count(*) FILTER (video_id NOT IN (SELECT video_id FROM uploads))
FROM details
"""
