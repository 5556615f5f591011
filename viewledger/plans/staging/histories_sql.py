"""DuckDB SQL for the SCD Type 2 tables."""

from viewledger.plans.shared_sql import VIDEO_FACTS, to_utc

SCD2_BACKFILL = f"""
WITH opening AS (
    FROM {VIDEO_FACTS} WINDOW w AS (PARTITION BY video_id ORDER BY d_date)
    QUALIFY row_number() OVER w = 1
         OR video_title IS DISTINCT FROM lag(video_title) OVER w
         OR category_id IS DISTINCT FROM lag(category_id) OVER w
         OR video_duration IS DISTINCT FROM lag(video_duration) OVER w)
SELECT video_id, d_date AS start_date, (row_number() OVER v)::INT AS version_no, video_title,
       category_id, video_duration, lead(d_date) OVER v - 1 AS end_date,
       lead(d_date) OVER v IS NULL AS is_active
FROM opening WINDOW v AS (PARTITION BY video_id ORDER BY d_date)
"""

SCD2_MERGE = f"""
WITH opening AS (
    SELECT *, {to_utc("landed_at")}::DATE AS start_date
    FROM channel_overview WINDOW w AS (PARTITION BY channel_id ORDER BY landed_at, arrival_no)
    QUALIFY row_number() OVER w = 1
         OR channel_name IS DISTINCT FROM lag(channel_name) OVER w
         OR description IS DISTINCT FROM lag(description) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w)
SELECT channel_id, (row_number() OVER v)::INT AS version_no, channel_name, description, country,
       start_date,
       if(lead(start_date) OVER v = start_date, start_date, lead(start_date) OVER v - 1) end_date,
       lead(start_date) OVER v IS NULL AS is_active
FROM opening WINDOW v AS (PARTITION BY channel_id ORDER BY landed_at, arrival_no)
"""
