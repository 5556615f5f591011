"""DuckDB SQL for the dashboard KPI cards."""

from viewledger.plans.dashboard.growth_sql import CHANNEL_DAILY_GROWTH
from viewledger.plans.shared_sql import (
    CHANNEL_FACTS,
    DATES,
    LATEST_CHANNEL_FACTS,
    VIDEO_FACTS,
    gain,
)

_CARD_COLUMNS = """count_subscriber_latest, count_video_latest, count_view_latest, count_like_latest,
count_comment_latest"""

_DAILY_TOTALS = f"""(
FROM (SELECT d_date, sum(subscriber_count)::BIGINT AS count_subscriber_latest,
             sum(video_count)::BIGINT AS count_video_latest,
             sum(view_count)::BIGINT AS count_view_latest
      FROM {CHANNEL_FACTS} GROUP BY 1)
LEFT JOIN (SELECT d_date, sum(video_like_count)::BIGINT AS count_like_latest,
                  sum(video_comment_count)::BIGINT AS count_comment_latest,
                  sum(video_view_count) AS view_total, count(*) AS fact_rows
           FROM {VIDEO_FACTS} GROUP BY 1) USING (d_date))"""

REFRESH_DASHBOARD = f"""
SELECT d_date, {_CARD_COLUMNS}, subscriber_per_day, video_per_day, view_per_day,
       if(videos = 0, 0, {gain("view_total", "first_views")} / videos) AS view_per_video
FROM (SELECT *, first_value(view_total) OVER (ORDER BY d_date) AS first_views,
             (SELECT count(DISTINCT video_id) FROM {VIDEO_FACTS} f SEMI JOIN {DATES} USING (d_date)
              WHERE f.d_date <= t.d_date) AS videos
      FROM {_DAILY_TOTALS} t)
JOIN (SELECT d_date, sum(subscriber_per_day)::BIGINT AS subscriber_per_day,
             sum(video_per_day)::BIGINT AS video_per_day, sum(view_per_day)::BIGINT AS view_per_day
      FROM ({CHANNEL_DAILY_GROWTH}) GROUP BY 1) USING (d_date)
"""

LATEST_COUNTERS = f"""
SELECT last_date, {_CARD_COLUMNS}
FROM (SELECT max(d_date) AS last_date FROM {DATES}) LEFT JOIN {_DAILY_TOTALS} ON d_date = last_date
"""

LATEST_COUNTERS_BY_CHANNEL = f"""
SELECT channel_id, channel_name, country, d_date AS last_date,
       (max(d_date) OVER () - d_date)::INT AS days_behind,
       subscriber_count AS count_subscriber_latest, video_count AS count_video_latest,
       view_count AS count_view_latest
FROM {LATEST_CHANNEL_FACTS}
"""

CROSS_FILTER_DATES = f"""
SELECT c.*, l.count_like_latest, l.count_comment_latest,
       {gain("l.view_total", "f.view_total")} AS views_gained
FROM (SELECT channel_id, count(*) AS date_count, min(d_date) AS first_date,
             max(d_date) AS last_date, coalesce(sum(fact_rows), 0)::BIGINT AS video_fact_rows
      FROM {CHANNEL_FACTS} JOIN {_DAILY_TOTALS} USING (d_date) GROUP BY 1) c
JOIN {_DAILY_TOTALS} f ON f.d_date = first_date
JOIN {_DAILY_TOTALS} l ON l.d_date = last_date
"""

DATE_HIERARCHY_ROLLUP = f"""
SELECT p.*, {_CARD_COLUMNS}
FROM (SELECT CASE grouping(year, quarter_no, month_no, day)
                 WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year'
                 ELSE 'total' END AS level_name,
             year, quarter_no, month_no, day, count(*) AS date_count, max(d_date) AS last_date
      FROM (SELECT *, quarter(d_date)::INT AS quarter_no, month AS month_no,
                   day(d_date)::INT AS day FROM {DATES})
      GROUP BY ROLLUP (year, quarter_no, month_no, day)) p
JOIN {_DAILY_TOTALS} ON d_date = last_date
"""
