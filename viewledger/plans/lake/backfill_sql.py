"""DuckDB SQL that summarizes each id's history across the whole lake."""

from viewledger.plans.shared_sql import (
    CRAWLED_ROWS,
    EXPORT_DAY,
    PAYLOAD_COLUMNS,
    staged_columns,
    union_all,
)


def _occurrence_summary_sql(table: str) -> str:
    position_columns = "item_no, reply_no" if table == "video_replies" else "item_no"
    return f"""
SELECT '{table}' AS table_name, {PAYLOAD_COLUMNS[table].split(",")[0]} AS row_id, count(*) AS row_count,
       count(page_id) AS crawled_rows, count(DISTINCT export_date) AS days_seen,
       min({EXPORT_DAY}) AS first_seen, max({EXPORT_DAY}) AS last_seen,
       last(row_hash ORDER BY export_date, arrival_no NULLS LAST, page_id, {position_columns}) AS last_hash
FROM (SELECT {staged_columns(table)}, arrival_no, page_id, {position_columns}
      FROM (SELECT DISTINCT * FROM {table} UNION ALL BY NAME FROM {CRAWLED_ROWS[table]}))
GROUP BY row_id
"""


BACKFILL_LAKE = union_all(map(_occurrence_summary_sql, PAYLOAD_COLUMNS))
