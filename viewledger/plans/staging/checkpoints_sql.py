"""DuckDB SQL for the watermark reports."""

from viewledger.plans.shared_sql import (
    PAYLOAD_COLUMNS,
    to_utc,
    mark,
    union_all,
    utc_time,
)

# (watermark name, source table, timestamp expression compared with the watermark)
_WATERMARK_SOURCES = (
    *((table, table, to_utc("landed_at")) for table in PAYLOAD_COLUMNS),
    ("video_comments_rows", "video_comments", utc_time("comment_updated_at")),
    ("video_replies_rows", "video_replies", utc_time("reply_updated_at")),
)

_PROGRESS = union_all(
    f"""
SELECT '{name}' AS table_name, min({timestamp}) AS oldest, max({timestamp}) AS newest, count(*) AS new_rows
FROM {table} WHERE coalesce({timestamp} > {mark(name, "NULL")}, true)"""
    for name, table, timestamp in _WATERMARK_SOURCES
)

CHECKPOINT_LOOKUP = f"""
SELECT table_name, {to_utc("stored.last_updated")} AS last_updated,
       coalesce(new_rows, 0) AS waiting_rows, oldest AS oldest_waiting, newest AS newest_waiting
FROM load_checkpoints stored FULL JOIN ({_PROGRESS}) USING (table_name)
"""

CHECKPOINT_ADVANCE = f"""
SELECT table_name, {to_utc("stored.last_updated")} AS old_mark,
       coalesce(newest, old_mark) AS last_updated, coalesce(new_rows, 0) AS new_rows
FROM load_checkpoints stored FULL JOIN ({_PROGRESS}) USING (table_name)
"""
