"""DuckDB SQL for the tables produced by each load strategy."""

from viewledger.plans.shared_sql import (
    NEWEST_FIRST,
    PAYLOAD_COLUMNS,
    first_row_per_key,
    to_utc,
    staged_columns,
    with_batch_flag,
)

LOAD_APPEND = f"""
SELECT {staged_columns("video_replies")}, if(in_batch, 'inserted', 'kept') AS load_action
FROM {with_batch_flag("video_replies")}
"""

LOAD_APPEND_KEYED = f"""
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY in_batch, arrival_no) > 1 clashes
    FROM (SELECT DISTINCT * FROM {with_batch_flag("video_comments")}))
SELECT channel_id, {to_utc("judged.landed_at")} AS landed_at, count(*) AS file_rows,
       count(*) FILTER (clashes) AS clashing_rows,
       if(bool_or(clashes), 'refused', 'loaded') AS load_status,
       if(bool_or(clashes), 0, count(*)) AS rows_stored,
       arg_min(comment_id, arrival_no) FILTER (clashes) AS first_clash
FROM judged WHERE in_batch GROUP BY 1, 2
"""


def _upsert_sql(table: str, key: str) -> str:
    return f"""
SELECT {staged_columns(table)},
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN bool_and(in_batch) OVER (PARTITION BY {key}) THEN 'inserted'
            ELSE 'updated' END AS load_action
FROM {with_batch_flag(table)}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY in_batch DESC, {NEWEST_FIRST}) = 1
"""


LOAD_SCD1 = _upsert_sql("all_videos", "video_id") + "AND video_id IS NOT NULL"

LOAD_SNAPSHOT = _upsert_sql("video_details", "video_id, export_date")

_MERGE_COLUMNS = f"arrival_no, {PAYLOAD_COLUMNS['video_playlists']}, export_date"

LOAD_MERGE = f"""
WITH entries AS (
         SELECT DISTINCT *, export_date = max(export_date) OVER () AS in_batch
         FROM video_playlists),
     offers AS (SELECT video_id, count(*) AS n FROM entries WHERE in_batch GROUP BY 1),
     target AS (
         SELECT *, coalesce(n, 0) AS match_count
         FROM {first_row_per_key("entries WHERE NOT in_batch AND video_id IS NOT NULL", "video_id")}
         LEFT JOIN offers USING (video_id))
SELECT {_MERGE_COLUMNS}, if(match_count = 0, 'kept', 'conflict') AS load_action, match_count
FROM target WHERE match_count <> 1
UNION ALL
SELECT {_MERGE_COLUMNS}, if(match_count IS NULL, 'inserted', 'updated'), coalesce(match_count, 0)
FROM entries LEFT JOIN (SELECT video_id, match_count FROM target) USING (video_id)
WHERE in_batch AND coalesce(match_count, 1) = 1
"""

LOAD_SNAPSHOT_LATEST = f"""
SELECT {PAYLOAD_COLUMNS["channel_overview"]}, strftime(load_time, '%Y-%m-%d') AS export_date, row_hash
FROM (SELECT {staged_columns("channel_overview")},
             max({to_utc("landed_at")}) OVER (PARTITION BY in_batch) AS load_time
      FROM {with_batch_flag("channel_overview")}
      WINDOW w AS (PARTITION BY channel_id ORDER BY in_batch DESC, {NEWEST_FIRST})
      QUALIFY row_number() OVER w = 1)
"""
