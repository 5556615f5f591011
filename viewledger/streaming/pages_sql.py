"""DuckDB SQL for the expected lake row and key counts after streaming page ingestion."""

from viewledger.plans.shared_sql import CRAWLED_ROWS, PAGES, PAYLOAD_COLUMNS, union_all

_LAKE_ROWS_SQL = union_all(
    f"SELECT '{table}', export_date, {PAYLOAD_COLUMNS[table].partition(',')[0]} FROM {rows}"
    for table, rows in CRAWLED_ROWS.items()
)

STREAM_PAGES_TO_LAKE = f"""
WITH landed (folder, export_date, id) AS (
    {_LAKE_ROWS_SQL}
    UNION ALL
    SELECT 'quarantine', export_date, page_id::VARCHAR FROM {PAGES} WHERE reason IS NOT NULL)
SELECT folder, export_date, count(*) AS row_count, count(DISTINCT id) AS key_count
FROM landed GROUP BY 1, 2
"""
