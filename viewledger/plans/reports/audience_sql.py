"""DuckDB SQL for the reports on comments and their authors."""

from viewledger.plans.shared_sql import COMMENTS, REPLIES, utc_time

_COMMENT_TIME = utc_time("comment_published_at")

_REPLY_TIME = utc_time("reply_published_at")

COMMENT_ACTIVITY_DAILY = f"""
WITH posts (channel_id, activity_date, is_reply, author, likes) AS (
    SELECT channel_id, {_COMMENT_TIME}::DATE, false, comment_author_channel_id, comment_like_count
    FROM {COMMENTS}
    UNION ALL
    SELECT channel_id, {_REPLY_TIME}::DATE, true, reply_channel_id, reply_like_count
    FROM {REPLIES} LEFT JOIN {COMMENTS} ON comment_id = comment_id_parrent)
SELECT channel_id, activity_date, count(*) FILTER (NOT is_reply) AS comment_total,
       count(*) FILTER (is_reply) AS reply_total, count(DISTINCT author) AS author_total,
       sum(coalesce(likes, 0))::BIGINT AS like_total
FROM posts WHERE activity_date IS NOT NULL GROUP BY 1, 2
"""

COMMENT_RESPONSE_TIMES = f"""
SELECT channel_id, count(*) AS comment_total, count(wait) AS answered_total,
       count(wait) / count(*) AS answered_share, median(wait) AS median_wait_seconds
FROM (SELECT channel_id, min(epoch({_REPLY_TIME}) - epoch({_COMMENT_TIME})) AS wait
      FROM {COMMENTS}
      LEFT JOIN {REPLIES} ON comment_id_parrent = comment_id AND reply_channel_id = channel_id
                         AND {_REPLY_TIME} >= {_COMMENT_TIME}
      WHERE {_COMMENT_TIME} IS NOT NULL GROUP BY channel_id, comment_id)
GROUP BY 1
"""

COMMENTER_RETENTION = f"""
WITH visits AS (
    SELECT channel_id, comment_author_channel_id AS author,
           date_trunc('week', {_COMMENT_TIME})::DATE AS visit_week,
           min(visit_week) OVER (PARTITION BY channel_id, author) AS cohort_week
    FROM {COMMENTS} WHERE author IS NOT NULL AND visit_week IS NOT NULL)
SELECT channel_id, cohort_week, ((visit_week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT author) AS active_authors, cohort_size,
       active_authors / cohort_size AS retention
FROM visits
JOIN (SELECT channel_id, cohort_week, count(DISTINCT author) cohort_size FROM visits GROUP BY ALL)
    USING (channel_id, cohort_week)
GROUP BY 1, 2, 3, cohort_size
"""

AUDIENCE_OVERLAP = """
WITH audiences AS (
    SELECT channel_id, comment_author_channel_id AS author,
           count(*) OVER (PARTITION BY channel_id) AS size
    FROM video_comments WHERE author IS NOT NULL GROUP BY 1, 2)
SELECT a.channel_id,
       (row_number() OVER (PARTITION BY a.channel_id ORDER BY count(*) DESC, b.channel_id))::INT
           AS rank_no,
       b.channel_id AS other_channel_id, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.author = b.author AND a.channel_id <> b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
QUALIFY rank_no <= 5
"""

_RANK_ITERATIONS = ",".join(f"""
    scores_{n + 1} AS MATERIALIZED (
        SELECT author_id, fanout,
               0.15 + 0.85 * (coalesce(inflow, 0) + (
                   SELECT sum(if(fanout = 0, score, 0)) / count(*) FROM scores_{n})) AS score
        FROM authors
        LEFT JOIN (SELECT target, sum(score / fanout) AS inflow
                   FROM edges JOIN scores_{n} ON author_id = source GROUP BY 1)
               ON target = author_id)""" for n in range(20))

COMMENTER_INFLUENCE = f"""
WITH edges AS MATERIALIZED (
         SELECT DISTINCT reply_channel_id AS source, comment_author_channel_id AS target
         FROM {REPLIES} JOIN {COMMENTS} ON comment_id = comment_id_parrent WHERE source <> target),
     authors AS MATERIALIZED (
         SELECT author_id, count(*) FILTER (sends) AS fanout, count(*) FILTER (NOT sends) repliers
         FROM (SELECT unnest([source, target]) author_id, unnest([true, false]) sends FROM edges)
         GROUP BY 1),
     scores_0 AS (SELECT author_id, fanout, 1::DOUBLE AS score FROM authors),
     {_RANK_ITERATIONS}
SELECT author_id, repliers, score FROM authors JOIN scores_20 USING (author_id)
"""
