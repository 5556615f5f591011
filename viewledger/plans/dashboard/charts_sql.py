"""DuckDB SQL for the dashboard charts."""

from viewledger.plans.shared_sql import (
    CHANNEL_FACTS,
    DATES,
    DURATION_GROUP,
    LATEST_CHANNEL_FACTS,
    LATEST_VIDEO_FACTS,
    UPLOADS,
    VIDEO_FACTS,
    gain,
)

_DURATION_GROUPS = f"""(
SELECT video_id, {DURATION_GROUP} AS duration_group
FROM {LATEST_VIDEO_FACTS} SEMI JOIN all_videos USING (video_id))"""

_FACTS_WITH_DATE_BOUNDS = f"""(
SELECT *, (SELECT min(d_date) FROM {DATES}) AS first_date,
       (SELECT max(d_date) FROM {DATES}) AS last_date
FROM {VIDEO_FACTS})"""

_VIEWS_GAINED = gain(
    "sum(video_view_count) FILTER (d_date = last_date)",
    "sum(video_view_count) FILTER (d_date = first_date)",
)

_PER_VIDEO_MEASURES = f"""{_VIEWS_GAINED} AS views_gained, count(DISTINCT video_id) AS video_count,
if(video_count = 0, 0, views_gained / video_count) AS view_per_video"""

VIEW_PER_VIDEO = f"SELECT {_PER_VIDEO_MEASURES} FROM {_FACTS_WITH_DATE_BOUNDS}"

VIEW_PER_VIDEO_BY_DURATION = f"""
SELECT duration_group, {_PER_VIDEO_MEASURES}
FROM {_FACTS_WITH_DATE_BOUNDS} LEFT JOIN {_DURATION_GROUPS} USING (video_id) GROUP BY 1
"""

VIEW_PER_VIDEO_BY_PLAYLIST = f"""
SELECT playlist_id, playlist_title, {_PER_VIDEO_MEASURES}
FROM {_FACTS_WITH_DATE_BOUNDS} LEFT JOIN {UPLOADS} USING (video_id) GROUP BY 1, 2
"""

VIEW_PER_VIDEO_BY_WEEK = f"""
SELECT year, month, week, first_date, last_date, {_PER_VIDEO_MEASURES}
FROM {VIDEO_FACTS} JOIN {DATES} USING (d_date)
JOIN (SELECT year, month, week, min(d_date) AS first_date, max(d_date) AS last_date
      FROM {DATES} GROUP BY ALL) USING (year, month, week)
GROUP BY 1, 2, 3, 4, 5
"""

COUNTER_TOTALS = f"""
SELECT d_date, duration_group, count(*) AS video_count,
       sum(video_view_count)::BIGINT AS view_total, sum(video_like_count)::BIGINT AS like_total,
       sum(video_comment_count)::BIGINT AS comment_total
FROM {VIDEO_FACTS} LEFT JOIN {_DURATION_GROUPS} USING (video_id) GROUP BY 1, 2
"""

CHANNEL_TREND = f"""
SELECT f.d_date, c.country, count(*) AS channel_count, sum(f.view_count)::BIGINT AS view_total,
       sum(f.subscriber_count)::BIGINT AS subscriber_total,
       sum(f.video_count)::BIGINT AS video_total
FROM {CHANNEL_FACTS} f JOIN {LATEST_CHANNEL_FACTS} c USING (channel_id) GROUP BY 1, 2
"""
