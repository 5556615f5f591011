"""DuckDB SQL for the reports on snapshot gaps, counter decreases and mismatched totals."""

from viewledger.plans.shared_sql import (
    CHANNEL_FACTS,
    COMMENTS,
    EXPORT_DAY,
    LATEST_UPLOADS,
    VIDEO_FACTS,
    union_all,
)

SNAPSHOT_GAPS = f"""
WITH gaps AS (
    SELECT video_id, d_date + 1 AS gap_start,
           lead(d_date) OVER (PARTITION BY video_id ORDER BY d_date) - 1 AS gap_end
    FROM {VIDEO_FACTS} QUALIFY gap_start <= gap_end)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
       (SELECT count(DISTINCT export_date)::INT FROM video_details
        WHERE {EXPORT_DAY} BETWEEN gap_start AND gap_end) AS crawled_days
FROM gaps
"""

COUNTER_DROPS = union_all(
    f"""
SELECT video_id, d_date, '{column}' AS counter_name, {column} AS value,
       lag({column}) OVER by_date AS previous_value,
       lead({column}) OVER by_date >= previous_value AS recovered
FROM {VIDEO_FACTS} WHERE {column} IS NOT NULL
WINDOW by_date AS (PARTITION BY video_id ORDER BY d_date)
QUALIFY value < previous_value"""
    for column in ("video_view_count", "video_like_count", "video_comment_count")
)

VANISHED_VIDEOS = f"""
SELECT video_id, playlist_id, video_title, {EXPORT_DAY} AS last_seen,
       min(crawled) AS first_missed, count(*) AS crawls_missed
FROM {LATEST_UPLOADS}
JOIN (SELECT DISTINCT playlist_id, {EXPORT_DAY} AS crawled FROM all_videos) USING (playlist_id)
WHERE crawled > last_seen GROUP BY ALL
"""

RECONCILE_CHANNEL_TOTALS = f"""
SELECT channel_id, c.d_date, video_count AS reported_videos, count(v.video_id) AS listed_videos,
       count(f.video_id) AS detailed_videos, video_count - listed_videos AS video_difference,
       view_count AS reported_views, sum(coalesce(video_view_count, 0))::BIGINT AS summed_views,
       view_count - summed_views AS view_difference
FROM {CHANNEL_FACTS} c
LEFT JOIN (SELECT DISTINCT playlist_id, export_date, video_id FROM all_videos) v
    USING (playlist_id, export_date)
LEFT JOIN {VIDEO_FACTS} f ON f.video_id = v.video_id AND f.d_date = c.d_date
GROUP BY channel_id, c.d_date, video_count, view_count
"""

RECONCILE_REPLY_COUNTS = f"""
SELECT video_id, count(*) AS thread_count, sum(reported)::BIGINT AS reported_replies,
       sum(kept)::BIGINT AS stored_replies,
       sum(greatest(reported - kept, 0))::BIGINT AS missing_replies,
       count(*) FILTER (reported > kept) AS short_threads,
       count(*) FILTER (reported < kept) AS stale_threads
FROM (SELECT video_id, coalesce(comment_reply_count, 0) AS reported,
             (SELECT count(DISTINCT reply_comment_id) FROM video_replies
              WHERE comment_id_parrent = comment_id) AS kept
      FROM {COMMENTS})
GROUP BY 1
"""
