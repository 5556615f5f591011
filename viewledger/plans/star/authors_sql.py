"""DuckDB SQL for the author dimension."""

from viewledger.plans.shared_sql import COMMENTS, REPLIES, utc_time

BUILD_COMMENT_STAR = f"""
WITH posts AS (
    SELECT comment_author_channel_id AS author_id, comment_author AS name,
           comment_author_url AS url, false AS is_reply, false AS is_orphan, channel_id, video_id,
           comment_like_count AS likes, {utc_time("comment_published_at")} AS published,
           comment_updated_at AS edited, arrival_no
    FROM {COMMENTS}
    UNION ALL
    SELECT reply_channel_id, reply_author, reply_author_url, true, comment_id IS NULL, channel_id,
           video_id, reply_like_count, {utc_time("reply_published_at")}, reply_updated_at,
           r.arrival_no
    FROM {REPLIES} r LEFT JOIN {COMMENTS} c ON comment_id = comment_id_parrent)
SELECT author_id, last(name ORDER BY edited, is_reply, arrival_no) AS author_name,
       last(url ORDER BY edited, is_reply, arrival_no) AS author_url,
       author_id IN (SELECT channel_id FROM channel_overview) AS is_channel,
       count(*) FILTER (NOT is_reply) AS comment_total, count(*) FILTER (is_reply) AS reply_total,
       count(*) FILTER (is_orphan) AS orphan_replies, count(DISTINCT channel_id) AS channel_total,
       count(DISTINCT video_id) AS video_total, coalesce(sum(likes), 0)::BIGINT AS like_total,
       min(published) AS first_published, max(published) AS last_published
FROM posts WHERE author_id IS NOT NULL GROUP BY author_id
"""
