"""DuckDB SQL for the table read back from the database sink."""

from viewledger.plans.shared_sql import first_row_per_key, staged_columns

WAREHOUSE_SINK = f"""
SELECT {staged_columns("playlist")} FROM {first_row_per_key("playlist", "playlist_id, export_date")}
"""
