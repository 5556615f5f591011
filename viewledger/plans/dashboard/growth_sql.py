"""DuckDB SQL for the growth reports."""

from viewledger.plans.shared_sql import (
    CHANNEL_FACTS,
    DATES,
    DURATION_GROUP,
    LATEST_UPLOADS,
    LATEST_VIDEO_FACTS,
    VIDEO_FACTS,
    utc_time,
)


def _delta_sql(column: str) -> str:
    return f"coalesce({column} - lag({column}) OVER by_date, 0)"


CHANNEL_DAILY_GROWTH = f"""
SELECT channel_id, d_date, lag(d_date) OVER by_date AS previous_date,
       {_delta_sql("view_count")} AS view_per_day,
       {_delta_sql("subscriber_count")} AS subscriber_per_day,
       {_delta_sql("video_count")} AS video_per_day
FROM {CHANNEL_FACTS} WINDOW by_date AS (PARTITION BY channel_id ORDER BY d_date)
"""

CHANNEL_WEEKLY_GROWTH = f"""
SELECT channel_id, d_date, lag(d_date) OVER by_date AS previous_date,
       {_delta_sql("view_count")} AS view_growth,
       {_delta_sql("subscriber_count")} AS subscriber_growth,
       {_delta_sql("video_count")} AS video_growth
FROM {CHANNEL_FACTS} WHERE dayname(d_date) = 'Monday'
WINDOW by_date AS (PARTITION BY channel_id ORDER BY d_date)
"""

LIKE_COMMENT_PER_DAY = f"""
SELECT *, {_delta_sql("like_total")} AS like_per_day, {_delta_sql("comment_total")} AS comment_per_day
FROM (SELECT d_date, sum(video_like_count)::BIGINT AS like_total,
             sum(video_comment_count)::BIGINT AS comment_total
      FROM {VIDEO_FACTS} GROUP BY 1)
WINDOW by_date AS (ORDER BY d_date)
"""

VIDEO_DAILY_GROWTH = f"""
SELECT *, (sum(views_gained) OVER last_week)::BIGINT AS views_gained_7d
FROM (SELECT video_id, d_date, (d_date - lag(d_date) OVER by_date)::INT AS days_since_previous,
             {_delta_sql("video_view_count")} AS views_gained,
             {_delta_sql("video_like_count")} AS likes_gained,
             {_delta_sql("video_comment_count")} AS comments_gained
      FROM {VIDEO_FACTS} WINDOW by_date AS (PARTITION BY video_id ORDER BY d_date))
WINDOW last_week AS (PARTITION BY video_id ORDER BY d_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

PUBLISH_CALENDAR_GROWTH = f"""
WITH videos AS (
         SELECT video_id, {utc_time("video_published_at")} AS published
         FROM {LATEST_UPLOADS} JOIN {LATEST_VIDEO_FACTS} USING (video_id)
         WHERE {DURATION_GROUP} <> '1. <=5m'),
     daily AS (
         SELECT ['total', 'year', 'quarter', 'month', 'day'][depth + 1] AS level_name,
                if(depth > 0, year(published), NULL)::INT AS published_year,
                if(depth > 1, quarter(published), NULL)::INT AS published_quarter,
                if(depth > 2, month(published), NULL)::INT AS published_month,
                if(depth > 3, day(published), NULL)::INT AS published_day,
                d_date, count(*) AS video_count, sum(video_like_count)::BIGINT AS like_total,
                sum(video_comment_count)::BIGINT AS comment_total
         FROM {VIDEO_FACTS} JOIN videos USING (video_id), range(5) AS levels (depth)
         WHERE isodow(d_date) <= 5 AND d_date IN (SELECT d_date FROM {DATES}) GROUP BY ALL)
SELECT *, {_delta_sql("like_total")} AS like_per_day, {_delta_sql("comment_total")} AS comment_per_day
FROM daily
WINDOW by_date AS (
    PARTITION BY level_name, published_year, published_quarter, published_month, published_day
    ORDER BY d_date)
"""
