"""Reports on comments, replies and their authors.

Unless stated otherwise, posts are deduplicated to their latest version. Authors are identified by
channel id because names are not unique; deleted authors have no id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    countDistinct,
    count_if,
    datediff,
    explode,
    lit,
    unix_seconds,
)

from viewledger.entities import VIDEO_COMMENTS, VIDEO_REPLIES
from viewledger.functions.casts import utc_time
from viewledger.functions.dates import to_utc_date, week_start
from viewledger.operators.graphs.pagerank import page_rank
from viewledger.operators.joins import find_hot_keys, salted_join, union_all
from viewledger.operators.ordered import summarize
from viewledger.operators.overlap import top_overlaps
from viewledger.plans.staging.tables import Staging, open_staging

INFLUENCE_ITERATIONS = 20
INFLUENCE_DAMPING = 0.85


def _get_current_comments(staging: Staging) -> DataFrame:
    """Return the latest version of each comment, with column names aligned to the replies."""
    return staging.latest(VIDEO_COMMENTS).select(
        "comment_id",
        "channel_id",
        col("comment_author_channel_id").alias("author"),
        col("comment_like_count").cast("long").alias("likes"),
        utc_time("comment_published_at").alias("published"),
    )


def _join_replies_to_threads(
    staging: Staging, threads: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join current replies to their parent comments, salting to handle skew from large threads."""
    parent_id = col("comment_id_parrent").alias("comment_id")
    replies = staging.latest(VIDEO_REPLIES).select(
        "reply_comment_id",
        parent_id,
        col("reply_channel_id").alias("author"),
        col("reply_like_count").cast("long").alias("likes"),
        utc_time("reply_published_at").alias("published"),
    )
    join_keys = ["comment_id"]
    hot_keys = find_hot_keys(staging.rows(VIDEO_REPLIES).select(parent_id), join_keys)
    return salted_join(
        replies, threads, join_keys, how, spread_by=["reply_comment_id"], hot=hot_keys
    )


def comment_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments, replies, distinct authors and likes per channel and publish date.

    A reply inherits its parent comment's channel, which is null if the parent is missing.
    """
    staging = open_staging(spark, data_dir)
    comments = _get_current_comments(staging)
    replies = _join_replies_to_threads(
        staging, comments.select("comment_id", "channel_id"), "left"
    )
    posts = union_all([comments, replies]).dropna(subset="published")
    return posts.groupBy(
        "channel_id", to_utc_date("published").alias("activity_date")
    ).agg(
        count_if(col("reply_comment_id").isNull()).alias("comment_total"),
        count("reply_comment_id").alias("reply_total"),
        countDistinct("author").alias("author_total"),
        coalesce(F.sum("likes"), lit(0)).alias("like_total"),
    )


def comment_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's comment response rate and median response time.

    A response is a reply by the channel itself, published no earlier than the comment. Response
    time is measured to the first response, and the median over answered comments is exact.
    """
    staging = open_staging(spark, data_dir)
    comments = _get_current_comments(staging).dropna(subset="published")
    threads = comments.select(
        "comment_id", "channel_id", col("published").alias("asked")
    )
    delay = unix_seconds("published") - unix_seconds("asked")
    is_response = (col("author") == col("channel_id")) & (delay >= 0)
    responses = _join_replies_to_threads(staging, threads).filter(is_response)
    response_times = responses.groupBy("channel_id", "comment_id").agg(
        F.min(delay).alias("wait")
    )

    totals = comments.groupBy("channel_id").agg(count("*").alias("comment_total"))
    channels = totals.join(
        summarize(response_times, ["channel_id"], "wait"), "channel_id", "left"
    )
    answered_count = coalesce("count", lit(0))
    return channels.select(
        "channel_id",
        "comment_total",
        answered_count.alias("answered_total"),
        (answered_count / col("comment_total")).alias("answered_share"),
        col("median").alias("median_wait_seconds"),
    )


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each channel's commenters.

    An author's cohort is the week (starting Monday) of their first comment on that channel.
    """
    comments = _get_current_comments(open_staging(spark, data_dir)).dropna(
        subset=["author", "published"]
    )
    # The number of calendar weeks bounds both each author's set and each cohort's window partition.
    weeks = collect_set(week_start(to_utc_date("published"))).alias("weeks")
    authors = comments.groupBy("channel_id", "author").agg(weeks)
    author_weeks = authors.select(
        "channel_id",
        array_min("weeks").alias("cohort_week"),
        explode("weeks").alias("week"),
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    activity = author_weeks.groupBy("channel_id", "cohort_week", weeks_since).agg(
        count("*").alias("active_authors")
    )
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    size = F.max("active_authors").over(Window.partitionBy("channel_id", "cohort_week"))
    return activity.withColumns(
        {"cohort_size": size, "retention": col("active_authors") / size}
    )


def audience_overlap(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each channel, find the top `n` other channels by number of shared commenters.

    Counts are exact and include authors who comment on nearly every channel. `jaccard` is the
    intersection over union of the two audiences.
    """
    comments = open_staging(spark, data_dir).rows(VIDEO_COMMENTS)
    audiences = comments.select("channel_id", "comment_author_channel_id").toDF(
        "group", "member"
    )
    return top_overlaps(audiences, n).withColumnsRenamed(
        {
            "group": "channel_id",
            "other_group": "other_channel_id",
            "shared": "shared_authors",
        }
    )


def commenter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by replies received, weighted by each replier's own score.

    `score` is PageRank over the reply graph, with a mean of 1. Repeated replies to the same author
    count as one edge, and self-replies are excluded.
    """
    staging = open_staging(spark, data_dir)
    threads = _get_current_comments(staging).select(
        "comment_id", col("author").alias("target")
    )
    replies = _join_replies_to_threads(staging, threads).withColumnRenamed(
        "author", "source"
    )
    edges = replies.filter(col("source") != col("target"))
    ranks = page_rank(edges, INFLUENCE_ITERATIONS, INFLUENCE_DAMPING)
    return ranks.withColumnsRenamed({"node": "author_id", "incoming": "repliers"})
