"""DuckDB SQL for the object store listing reports."""

from viewledger.plans.shared_sql import PAYLOAD_COLUMNS, to_utc

_OBJECTS = rf"""(
SELECT * REPLACE ({to_utc("last_modified")} AS last_modified),
       split_part(file_key, '/', 1) AS folder,
       CASE WHEN regexp_matches(file_key, '(?s)/year=\d{{4}}/month=\d\d/.*\d{{8}}\.parquet$')
            THEN file_key[-16:-9] END AS stamp
FROM lake_files)"""

LAKE_SCAN_INCREMENTAL = f"""
SELECT bucket_name, file_key, folder AS table_name, stamp AS export_date, last_modified,
       (row_number() OVER (PARTITION BY bucket_name, folder ORDER BY file_key))::INT AS load_order
FROM {_OBJECTS} LEFT JOIN load_checkpoints marks ON marks.table_name = folder
WHERE folder IN {tuple(PAYLOAD_COLUMNS)} AND ends_with(file_key, '.parquet')
  AND last_modified > coalesce({to_utc("last_updated")}, TIMESTAMP '2000-01-01')
"""

LAKE_INVENTORY = f"""
SELECT bucket_name, folder, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (dated IS NULL) AS stray_objects,
       min(dated) AS first_date, max(dated) AS last_date,
       coalesce(last_date - first_date + 1 - count(DISTINCT dated), 0) AS missing_days,
       count(*) FILTER (last_modified::DATE > dated) AS late_files
FROM (SELECT *, try_strptime(stamp, '%Y%m%d')::DATE AS dated FROM {_OBJECTS})
GROUP BY bucket_name, folder
"""
