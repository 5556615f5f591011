"""DuckDB SQL for the staging tables after ingestion."""

from viewledger.plans.shared_sql import (
    CRAWLED_ROWS,
    first_row_per_key,
    is_new_edit,
    staged_columns,
)


def _upsert_sql(table: str, id_column: str, *extra_key_columns: str) -> str:
    source_sql = f"(FROM {table} UNION ALL BY NAME FROM {CRAWLED_ROWS[table]}) WHERE {id_column} IS NOT NULL"
    order_by = (
        "page_id IS NULL, export_date DESC, arrival_no DESC, page_id DESC, item_no DESC"
    )
    key = ", ".join([id_column, *extra_key_columns])
    return f"SELECT {staged_columns(table)} FROM {first_row_per_key(source_sql, key, order_by)}"


def _append_sql(
    table: str, id_column: str, updated_at_column: str, position_columns: str
) -> str:
    source_sql = f"""(
FROM {table} UNION ALL BY NAME
FROM {CRAWLED_ROWS[table]} WHERE {id_column} IS NOT NULL AND {is_new_edit(updated_at_column, f"{table}_rows")})"""
    deduplicated_sql = first_row_per_key(
        source_sql,
        f"{id_column}, {updated_at_column}",
        f"arrival_no NULLS LAST, {position_columns}",
    )
    return f"SELECT {staged_columns(table)} FROM {deduplicated_sql}"


INGEST_CHANNEL_OVERVIEW = _upsert_sql("channel_overview", "channel_id", "export_date")
INGEST_ALL_VIDEOS = _upsert_sql("all_videos", "video_id")
INGEST_VIDEO_DETAILS = _upsert_sql("video_details", "video_id", "export_date")
INGEST_PLAYLISTS = _upsert_sql("playlist", "playlist_id")
INGEST_VIDEO_PLAYLISTS = _upsert_sql("video_playlists", "video_id")
INGEST_VIDEO_COMMENTS = _append_sql(
    "video_comments", "comment_id", "comment_updated_at", "page_id, item_no"
)
INGEST_VIDEO_REPLIES = _append_sql(
    "video_replies",
    "reply_comment_id",
    "reply_updated_at",
    "page_id, item_no, reply_no",
)
