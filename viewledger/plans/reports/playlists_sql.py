"""DuckDB SQL for the curated playlist reports."""

from viewledger.plans.shared_sql import EXPORT_DAY

PLAYLIST_MEMBERSHIPS = f"""
SELECT playlist_id, video_id, min({EXPORT_DAY}) AS first_seen, max({EXPORT_DAY}) AS last_seen,
       max(export_date) = max(max(export_date)) OVER (PARTITION BY playlist_id) AS is_current
FROM video_playlists GROUP BY playlist_id, video_id
QUALIFY video_id IS NOT NULL
"""

PLAYLIST_CLUSTERS = """
WITH RECURSIVE
    entries AS (SELECT DISTINCT playlist_id, video_id FROM video_playlists),
    links AS (
        SELECT DISTINCT a.playlist_id AS one, b.playlist_id AS other
        FROM entries a JOIN entries b USING (video_id)),
    reach (playlist_id, origin) AS (
        SELECT playlist_id, playlist_id FROM entries
        UNION
        SELECT other, origin FROM reach JOIN links ON playlist_id = one WHERE origin < other),
    labels AS (SELECT playlist_id, min(origin) AS cluster_id FROM reach GROUP BY 1)
SELECT * FROM labels
JOIN (SELECT cluster_id, count(DISTINCT playlist_id) AS cluster_playlists,
             count(DISTINCT video_id) AS cluster_videos
      FROM labels JOIN entries USING (playlist_id) GROUP BY 1) USING (cluster_id)
"""
