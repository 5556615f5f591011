"""DuckDB SQL for the video reports."""

from viewledger.plans.shared_sql import (
    DURATION_GROUP,
    LATEST_CHANNEL_FACTS,
    LATEST_UPLOADS,
    LATEST_VIDEO_FACTS,
    VIDEO_FACTS,
    utc_time,
)

_VIDEOS = f"""(
SELECT *, {DURATION_GROUP} AS duration_group, {utc_time("published_at")}::DATE AS published
FROM {LATEST_VIDEO_FACTS})"""

TOP_VIDEOS_PER_CHANNEL = f"""
SELECT channel_id,
       (row_number() OVER (PARTITION BY channel_id ORDER BY views_gained DESC, video_id))::INT
           AS rank_no,
       video_id, video_title, views_gained
FROM {LATEST_CHANNEL_FACTS} JOIN {LATEST_UPLOADS} USING (playlist_id)
JOIN (SELECT video_id,
             arg_max(video_view_count, d_date) - arg_min(video_view_count, d_date) AS views_gained
      FROM {VIDEO_FACTS} WHERE video_view_count IS NOT NULL GROUP BY 1) USING (video_id)
QUALIFY rank_no <= 10
"""

VIDEO_LAUNCH_CURVE = f"""
SELECT duration_group, (f.d_date - published)::INT AS age_days, count(*) AS video_count,
       avg(f.video_view_count) AS mean_views, median(f.video_view_count) AS median_views
FROM {VIDEO_FACTS} f JOIN {_VIDEOS} USING (video_id)
WHERE age_days BETWEEN 0 AND 30 AND f.video_view_count IS NOT NULL GROUP BY 1, 2
"""


def _engagement_rate_sql(metric_column: str) -> str:
    non_null_filter = (
        f"FILTER ({metric_column} IS NOT NULL AND video_view_count IS NOT NULL)"
    )
    return f"coalesce(sum({metric_column}) {non_null_filter} / nullif(sum(video_view_count) {non_null_filter}, 0), 0)"


ENGAGEMENT_BY_CATEGORY = f"""
SELECT category_id, count(*) AS video_count, sum(video_view_count)::BIGINT AS view_total,
       {_engagement_rate_sql("video_like_count")} AS likes_per_view,
       {_engagement_rate_sql("video_comment_count")} AS comments_per_view
FROM {VIDEO_FACTS} WHERE export_date = (SELECT max(export_date) FROM video_details) GROUP BY 1
"""

DURATION_EFFECT_ON_VIEWS = f"""
SELECT duration_group, count(*) AS video_count,
       if(count(DISTINCT age) > 1, regr_intercept(y, ln(1 + age)), NULL) AS intercept,
       if(count(DISTINCT age) > 1, regr_slope(y, ln(1 + age)), NULL) AS slope,
       exp(intercept + slope * ln(31)) - 1 AS views_at_30_days
FROM (SELECT duration_group, d_date - published AS age, ln(1 + video_view_count) AS y
      FROM {_VIDEOS})
WHERE age >= 0 AND y IS NOT NULL GROUP BY 1
"""


def _views_per_day_sql(start_date: str, end_date: str) -> str:
    return f"""(
SELECT (arg_max(video_view_count, d_date) - arg_min(video_view_count, d_date))
       / nullif(max(d_date) - min(d_date), 0)
FROM facts f
WHERE f.video_id = c.video_id AND video_view_count IS NOT NULL
  AND d_date BETWEEN {start_date} AND {end_date})"""


TITLE_CHANGE_EFFECT = f"""
WITH facts AS {VIDEO_FACTS},
     changes AS (
         SELECT video_id, d_date AS changed_on, lag(d_date) OVER by_date AS last_old,
                lag(video_title) OVER by_date AS old_title, video_title AS new_title
         FROM facts WINDOW by_date AS (PARTITION BY video_id ORDER BY d_date)
         QUALIFY last_old IS NOT NULL AND old_title IS DISTINCT FROM new_title)
SELECT video_id, changed_on, old_title, new_title,
       {_views_per_day_sql("last_old - 7", "last_old")} AS views_per_day_before,
       {_views_per_day_sql("changed_on", "changed_on + 7")} AS views_per_day_after
FROM changes c
"""
