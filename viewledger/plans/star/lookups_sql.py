"""DuckDB SQL for the calendars and dimension joins."""

from viewledger.plans.shared_sql import (
    CHANNEL_FACTS,
    COMMENTS,
    DATES,
    LATEST_UPLOADS,
    LATEST_VIDEO_FACTS,
    VIDEO_FACTS,
    utc_time,
)
from viewledger.plans.star.build_sql import DIM_VIDEO_LATEST, FACT_VIDEO_DETAIL

CALENDAR = f"""
WITH spans (calendar_name, known) AS (
         SELECT 'snapshot', d_date FROM {DATES}
         UNION ALL SELECT 'channel_published', {utc_time("published_at")} FROM {CHANNEL_FACTS}
         UNION ALL SELECT 'video_published', {utc_time("video_published_at")} FROM {LATEST_UPLOADS}),
     dense AS (
         SELECT calendar_name,
                unnest(generate_series(make_date(year(min(known)), 1, 1),
                                       make_date(year(max(known)), 12, 31),
                                       INTERVAL 1 DAY))::DATE AS d_date
         FROM spans GROUP BY 1)
SELECT calendar_name, d_date, year(d_date)::INT AS year, quarter(d_date)::INT AS quarter_no,
       'Qtr ' || quarter(d_date) AS quarter_label, month(d_date)::INT AS month_no,
       monthname(d_date) AS month_name, day(d_date)::INT AS day
FROM dense
"""

JOIN_STAR = f"""
SELECT f.*, video_title, video_duration, playlist_id, playlist_title, week, month, year
FROM ({FACT_VIDEO_DETAIL}) f
LEFT JOIN ({DIM_VIDEO_LATEST}) USING (video_id)
LEFT JOIN {DATES} USING (d_date)
"""

JOIN_CALENDAR = f"""
SELECT year, month_no, month_name, quarter_label,
       (row_number() OVER (ORDER BY year, month_no))::INT AS sort_position,
       count(v.video_id) AS video_count, sum(video_duration)::BIGINT AS total_duration
FROM ({CALENDAR}) c
LEFT JOIN {LATEST_UPLOADS} v ON {utc_time("video_published_at")}::DATE = c.d_date
LEFT JOIN {LATEST_VIDEO_FACTS} f ON f.video_id = v.video_id
WHERE calendar_name = 'video_published'
GROUP BY year, month_no, month_name, quarter_label
"""

JOIN_TITLE_AS_OF = f"""
WITH titles AS (
    SELECT video_id, video_title, d_date AS title_since
    FROM {VIDEO_FACTS} WINDOW w AS (PARTITION BY video_id ORDER BY d_date)
    QUALIFY row_number() OVER w = 1 OR video_title IS DISTINCT FROM lag(video_title) OVER w)
SELECT c.*, video_title, title_since
FROM (SELECT comment_id, video_id, {utc_time("comment_published_at")}::DATE AS comment_date
      FROM {COMMENTS}) c
LEFT JOIN titles t ON t.video_id = c.video_id AND title_since <= comment_date
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY title_since DESC) = 1
"""
