"""DuckDB SQL for flattening API response pages."""

from viewledger.plans.shared_sql import (
    CRAWLED_ROWS,
    ITEMS,
    first_row_per_key,
    is_new_edit,
    utc_time,
)

SCAN_API_PAGES = f"""
SELECT page_id, item_no, endpoint, request_key, export_date, item ->> '$.id' AS item_id,
       coalesce(json_array_length(item, '$.replies.comments'), 0)::INT AS reply_items
FROM {ITEMS}
"""

FLATTEN_CHANNELS = f"SELECT * FROM {CRAWLED_ROWS['channel_overview']}"

FLATTEN_VIDEO_DETAILS = f"SELECT * FROM {CRAWLED_ROWS['video_details']}"

FLATTEN_PLAYLISTS = f"SELECT * FROM {CRAWLED_ROWS['playlist']}"

FLATTEN_COMMENTS = f"SELECT * FROM {CRAWLED_ROWS['video_comments']}"

FLATTEN_REPLIES = f"SELECT * FROM {CRAWLED_ROWS['video_replies']}"

FLATTEN_PLAYLIST_ITEMS = f"""
SELECT *, true AS is_upload FROM {CRAWLED_ROWS["all_videos"]}
UNION ALL SELECT *, false FROM {CRAWLED_ROWS["video_playlists"]}
"""

FLATTEN_COMMENT_THREADS = f"""
WITH threads AS {CRAWLED_ROWS["video_comments"]},
     replies AS (FROM {CRAWLED_ROWS["video_replies"]} JOIN threads USING (page_id, item_no))
SELECT 'comment' AS kind, comment_id AS post_id, NULL::VARCHAR AS parent_id, video_id,
       comment_author_channel_id AS author_channel_id, comment_text_display AS text_display,
       comment_like_count AS like_count, {utc_time("comment_published_at")} AS published_at,
       {utc_time("comment_updated_at")} AS updated_at
FROM {first_row_per_key("threads", "comment_id", "page_id DESC, item_no DESC")}
WHERE comment_id IS NOT NULL
UNION ALL
SELECT 'reply', reply_comment_id, comment_id_parrent, video_id, reply_channel_id,
       reply_text_display, reply_like_count, {utc_time("reply_published_at")},
       {utc_time("reply_updated_at")}
FROM {first_row_per_key("replies", "reply_comment_id", "page_id DESC, item_no DESC, reply_no DESC")}
WHERE reply_comment_id IS NOT NULL
"""

COMMENTS_SINCE_CHECKPOINT = f"""
SELECT * EXCLUDE (page_id, item_no)
FROM {first_row_per_key(CRAWLED_ROWS["video_comments"], "comment_id, comment_updated_at", "page_id, item_no")}
WHERE comment_id IS NOT NULL AND {is_new_edit("comment_updated_at", "video_comments_rows")}
"""

REPLIES_SINCE_CHECKPOINT = f"""
SELECT reply_comment_id, {utc_time("r.reply_updated_at")} AS reply_updated_at,
       min(comment_id_parrent) AS comment_id_parrent, count(*) AS sightings,
       bool_or({is_new_edit("comment_updated_at", "video_comments_rows")}) AS parent_is_new
FROM {CRAWLED_ROWS["video_replies"]} r JOIN {CRAWLED_ROWS["video_comments"]} USING (page_id, item_no)
WHERE reply_comment_id IS NOT NULL AND {is_new_edit("r.reply_updated_at", "video_replies_rows")}
GROUP BY 1, 2
"""
