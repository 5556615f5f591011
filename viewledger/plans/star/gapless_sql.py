"""DuckDB SQL for the gap-filled daily video facts."""

from viewledger.plans.shared_sql import VIDEO_FACTS

_COUNTERS = ("video_view_count", "video_like_count", "video_comment_count")


def _interpolate_sql(name: str) -> str:
    point = f"CASE WHEN {name} IS NOT NULL THEN {{'day': d_date, 'value': {name}::HUGEINT}} END"
    before = f"(max({point}) OVER earlier)"
    after = f"(min({point}) OVER later)"
    weighted = f"{before}.value * ({after}.day - d_date) + {after}.value * (d_date - {before}.day)"
    return f"CASE WHEN {name} IS NULL THEN ({weighted}) // ({after}.day - {before}.day) END::BIGINT"


FILL_SNAPSHOT_GAPS = f"""
WITH days AS (
         SELECT video_id,
                unnest(generate_series(min(d_date), max(d_date), INTERVAL 1 DAY))::DATE AS d_date
         FROM {VIDEO_FACTS} GROUP BY video_id),
     estimated AS (
         SELECT *, [{", ".join(map(_interpolate_sql, _COUNTERS))}] AS estimates
         FROM days LEFT JOIN {VIDEO_FACTS} USING (video_id, d_date)
         WINDOW earlier AS (PARTITION BY video_id ORDER BY d_date),
                later AS (PARTITION BY video_id ORDER BY d_date DESC))
SELECT video_id, d_date, export_date IS NOT NULL AS has_snapshot,
       coalesce(video_view_count, estimates[1]) AS video_view_count,
       coalesce(video_like_count, estimates[2]) AS video_like_count,
       coalesce(video_comment_count, estimates[3]) AS video_comment_count,
       list_count(estimates)::INT AS filled_counters
FROM estimated
"""
