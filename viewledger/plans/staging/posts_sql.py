"""DuckDB SQL for post ingestion with per-channel watermarks.

A watermark is the maximum update time seen so far, including posts that were filtered out, so it
can be computed without replaying the runs.
"""

from viewledger.plans.shared_sql import (
    COMMENTS,
    CRAWLED_ROWS,
    first_row_per_key,
    staged_columns,
    union_all,
    utc_time,
)

_OWNER_CHANNELS = f"(SELECT page_id, item_no, channel_id AS owner FROM {CRAWLED_ROWS['video_comments']})"


def _new_posts_sql(
    kind: str,
    table: str,
    id_column: str,
    updated_at_column: str,
    earlier: str,
    position: str,
) -> str:
    return f"""
WITH posts AS (
         SELECT *, {utc_time(updated_at_column)} AS updated_at
         FROM {CRAWLED_ROWS[table]} JOIN {_OWNER_CHANNELS} USING (page_id, item_no)
         WHERE {id_column} IS NOT NULL AND updated_at IS NOT NULL),
     seen AS (
         SELECT owner, export_date AS seen_on, updated_at AS edited FROM posts
         UNION ALL
         SELECT channel_id, '', {utc_time(updated_at_column)} FROM {earlier}),
     marks AS (
         SELECT owner, export_date, max(edited) FILTER (seen_on < export_date) AS old_mark,
                max(edited) FILTER (seen_on <= export_date) AS new_mark
         FROM (SELECT DISTINCT owner, export_date FROM posts) JOIN seen USING (owner) GROUP BY ALL),
     passing AS (
         FROM posts LEFT JOIN marks USING (owner, export_date)
         ANTI JOIN {table} USING ({id_column}, {updated_at_column})
         WHERE coalesce(updated_at > old_mark, true))
SELECT '{kind}' AS kind, {id_column} AS post_id, updated_at, owner AS channel_id, export_date,
       row_hash, old_mark, new_mark
FROM (SELECT {staged_columns(table)}, updated_at, owner, old_mark, new_mark
      FROM {first_row_per_key("passing", f"{id_column}, updated_at", f"export_date, {position}")})
"""


INGEST_POSTS_PER_CHANNEL = union_all(
    [
        _new_posts_sql(
            "comment",
            "video_comments",
            "comment_id",
            "comment_updated_at",
            earlier="video_comments",
            position="page_id, item_no",
        ),
        _new_posts_sql(
            "reply",
            "video_replies",
            "reply_comment_id",
            "reply_updated_at",
            earlier=f"video_replies JOIN {COMMENTS} ON comment_id = comment_id_parrent",
            position="page_id, item_no, reply_no",
        ),
    ]
)
