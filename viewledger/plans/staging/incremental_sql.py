"""DuckDB SQL for the incremental load report."""

from viewledger.plans.shared_sql import to_utc, mark, union_all, with_batch_flag

# (table, load mode, ID column, key columns)
_LOAD_SPECS = (
    ("channel_overview", "snapshot", "channel_id", "channel_id, export_date"),
    ("all_videos", "overwrite", "video_id", "video_id"),
    ("video_details", "snapshot", "video_id", "video_id, export_date"),
    ("playlist", "overwrite", "playlist_id", "playlist_id"),
    ("video_playlists", "overwrite", "video_id", "video_id"),
    ("video_comments", "append", "comment_id", "comment_id, comment_updated_at"),
    (
        "video_replies",
        "append",
        "reply_comment_id",
        "reply_comment_id, reply_updated_at",
    ),
)

LOAD_INCREMENTAL = union_all(
    f"""
WITH keys AS (
    SELECT bool_or(NOT in_batch) AS stored, bool_or(in_batch) AS offered
    FROM {with_batch_flag(table)} WHERE {id_column} IS NOT NULL GROUP BY {key})
SELECT '{table}' AS table_name, '{mode}' AS load_mode, {mark(table)} AS old_mark,
       count(*) AS rows_read, count(*) - count({id_column}) AS rows_rejected,
       (SELECT count(*) FROM keys WHERE stored) AS rows_before,
       (SELECT count(*) FROM keys) AS rows_after,
       (SELECT count(*) FROM keys WHERE stored AND offered AND '{mode}' <> 'append') keys_updated,
       coalesce({to_utc("max(landed_at)")}, {mark(table)}) AS new_mark
FROM {with_batch_flag(table)} WHERE in_batch"""
    for table, mode, id_column, key in _LOAD_SPECS
)
