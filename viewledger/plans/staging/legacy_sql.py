"""DuckDB SQL for the load from a write log of legacy-layout files."""

from viewledger.plans.shared_sql import (
    first_row_per_key,
    to_utc,
    mark,
    staged_columns,
    union_all,
)

_DATED_FILE_PATTERN = r"(?s)/year=\d{4}/month=\d\d/.*\d{8}\.parquet$"


def _row_lineage_sql(
    table: str, rows_column: str, key_columns: list[str], sort_direction: str
) -> str:
    def latest_writes_sql(condition: str) -> str:
        newest_first = "written DESC, write_no DESC"
        return first_row_per_key(
            f"writes WHERE {condition}", "bucket_name, file_key", newest_first
        )

    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_columns)
    order_columns = ["run_no", "file_key", "bucket_name", "row_no"]
    order_by = ", ".join(f"{name} {sort_direction}" for name in order_columns)
    return f"""
WITH writes AS (
         SELECT write_no, bucket_name, file_key, {to_utc("last_modified")} AS written,
                {rows_column} AS items
         FROM lake_objects
         WHERE split_part(file_key, '/', 1) = '{table}' AND ends_with(file_key, '.parquet')
           AND written > TIMESTAMP '2000-01-01'),
     first_run AS {latest_writes_sql(f"written <= {mark(table)}")},
     runs AS (
         SELECT *, 1 AS run_no FROM first_run
         UNION ALL
         SELECT *, 2 FROM {latest_writes_sql("written > ALL (SELECT written FROM first_run)")}),
     lines AS (
         SELECT * EXCLUDE (item), item.*
         FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
                      unnest(range(len(items)))::INT AS row_no,
                      CASE WHEN regexp_matches(file_key, '{_DATED_FILE_PATTERN}')
                           THEN file_key[-16:-9] END AS export_date
               FROM runs)),
     judged AS (
         SELECT *, 'quarantined' AS outcome FROM lines WHERE {has_null_key}
         UNION ALL
         SELECT *, 'staged' FROM {first_row_per_key(f"lines WHERE NOT ({has_null_key})", ", ".join(key_columns), order_by)})
SELECT write_no, row_no, '{table}' AS table_name, bucket_name, file_key, run_no, {key_columns[0]} AS row_id,
       export_date, row_hash, outcome
FROM (SELECT {", ".join(order_columns)}, write_no, outcome, {staged_columns(table)} FROM judged)
"""


LOAD_LEGACY_LAKE = union_all(
    [
        _row_lineage_sql("all_videos", "upload_rows", ["video_id"], "DESC"),
        _row_lineage_sql(
            "video_details", "detail_rows", ["video_id", "export_date"], "DESC"
        ),
        _row_lineage_sql(
            "video_replies",
            "reply_rows",
            ["reply_comment_id", "reply_updated_at"],
            "ASC",
        ),
    ]
)
