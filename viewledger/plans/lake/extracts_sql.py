"""DuckDB SQL for the lake's contents after landing full extracts."""

from viewledger.plans.shared_sql import PAYLOAD_COLUMNS

LAKE_WRITE_DAILY = f"""
SELECT DISTINCT arrival_no, {PAYLOAD_COLUMNS["all_videos"]},
       export_date[1:4] AS year, export_date[5:6] AS month, export_date[7:8] AS day
FROM all_videos
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY playlist_id, export_date)
"""
