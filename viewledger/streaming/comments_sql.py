"""DuckDB SQL for the expected output of the comment streaming jobs."""

from viewledger.plans.shared_sql import (
    CRAWLED_ROWS,
    first_row_per_key,
    is_new_edit,
    utc_time,
)

STREAM_NEW_COMMENTS = f"""
SELECT comment_id, {utc_time("c.comment_updated_at")} AS comment_updated_at, channel_id, video_id,
       comment_author_channel_id, comment_text_display, comment_like_count, page_id
FROM {first_row_per_key(CRAWLED_ROWS["video_comments"], "comment_id, comment_updated_at", "page_id, item_no")} c
WHERE comment_id IS NOT NULL AND {is_new_edit("c.comment_updated_at", "video_comments_rows")}
"""

STREAM_COMMENT_VOLUME = f"""
SELECT channel_id, date_trunc('hour', edited) AS window_start, count(*) AS event_count,
       min(edited) AS first_event, max(edited) AS last_event
FROM (SELECT DISTINCT channel_id, comment_id, {utc_time("comment_updated_at")} AS edited
      FROM video_comments)
GROUP BY 1, 2
"""
