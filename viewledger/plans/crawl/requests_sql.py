"""DuckDB SQL for the crawler request reports."""

from viewledger.plans.shared_sql import CHANNEL_FACTS

SELECT_BY_PARENT_KEYS = f"""
SELECT channel_id, video_id,
       (SELECT count(DISTINCT export_date) FROM video_details d WHERE d.video_id = v.video_id)
           AS snapshot_days,
       (SELECT count(DISTINCT comment_id) FROM video_comments c WHERE c.video_id = v.video_id)
           AS comment_total,
       (SELECT count(DISTINCT reply_comment_id)
        FROM video_comments c JOIN video_replies ON comment_id_parrent = comment_id
        WHERE c.video_id = v.video_id) AS reply_total
FROM (SELECT DISTINCT channel_id, video_id
      FROM {CHANNEL_FACTS} f JOIN all_videos USING (playlist_id)
      WHERE f.export_date = (SELECT max(export_date) FROM channel_overview)
        AND video_id IS NOT NULL) v
"""

FIRST_N_PER_CHANNEL = """
SELECT channel_id, export_date, playlist_id,
       (row_number() OVER (crawl ORDER BY min(arrival_no)))::INT AS position_no,
       greatest(count(*) OVER crawl - 25, 0) AS playlists_cut
FROM playlist GROUP BY channel_id, export_date, playlist_id
WINDOW crawl AS (PARTITION BY channel_id, export_date)
QUALIFY position_no <= 25
"""

VIDEO_REQUEST_BATCHES = """
WITH newest AS (
         FROM all_videos QUALIFY export_date = max(export_date) OVER (PARTITION BY playlist_id)),
     numbered AS (
         SELECT playlist_id, video_id,
                row_number() OVER (PARTITION BY playlist_id ORDER BY min(arrival_no)) AS place
         FROM newest WHERE video_id IS NOT NULL GROUP BY playlist_id, video_id)
SELECT playlist_id, ceil(place / 50)::INT AS batch_no, count(*)::INT AS video_count,
       string_agg(video_id, ',' ORDER BY place) AS video_ids
FROM numbered GROUP BY 1, 2
"""
