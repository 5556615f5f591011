"""Star schema extension for comments, replies and their authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
)

from viewledger.entities import CHANNEL_OVERVIEW, VIDEO_COMMENTS, VIDEO_REPLIES
from viewledger.functions.casts import utc_time
from viewledger.operators.joins import salted_join, union_all
from viewledger.plans.staging.tables import Staging, open_staging
from viewledger.plans.star import models
from viewledger.plans.star.build import store_models
from viewledger.plans.star.data_tests import (
    PrimaryKey,
    ForeignKey,
    report_failures,
    run_data_tests,
)
from viewledger.sources.lake import arrival_order
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.warehouse import Warehouse

COMMENT_STAR_TESTS = (
    PrimaryKey("dim_author", "author_id"),
    PrimaryKey("fact_comment", "comment_id"),
    PrimaryKey("fact_reply", "reply_id"),
    ForeignKey(
        "fact_comment",
        "comment_author_channel_id",
        PrimaryKey("dim_author", "author_id"),
    ),
    ForeignKey("fact_reply", "author_id", PrimaryKey("dim_author", "author_id")),
    ForeignKey("fact_reply", "comment_id", PrimaryKey("fact_comment", "comment_id")),
)

_REPLY_FACT_COLUMNS = [
    "reply_id",
    "comment_id",
    "channel_id",
    "video_id",
    "author_id",
    "reply_text_display",
    "like_count",
    "published_at",
    "updated_at",
]


def build_comment_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild and test `dim_author`, `fact_comment` and `fact_reply`, and return `dim_author`.

    Posts are deduplicated to their latest version, and an author's name comes from their latest
    post. Replies inherit the parent comment's channel and video, which are null for orphan replies.
    Posts without an author are retained in the fact tables. Test results are written to
    `comment_test_results`; with `strict`, a failed test fails the job after all tables are written.
    """
    staging = open_staging(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    comments_df = materialize(_build_comment_posts(staging))
    replies_df = materialize(_build_reply_posts(staging, comments_df))
    definitions = {
        "dim_author": lambda _: _build_author_dimension(
            staging, union_all([comments_df, replies_df])
        ),
        "fact_comment": models.comment_facts,
        "fact_reply": lambda _: replies_df.select(_REPLY_FACT_COLUMNS),
    }
    star = store_models(staging, warehouse, definitions)
    delete_materialized(comments_df, replies_df)
    results_df = run_data_tests(star, COMMENT_STAR_TESTS)
    report_failures(warehouse.replace_model("comment_test_results", results_df), strict)
    return star["dim_author"]


def _with_post_columns(
    df: DataFrame, prefix: str, post_id_column: str, author_id_column: str
) -> DataFrame:
    """Add the columns shared by comments and replies. `recency` orders an author's posts."""
    is_reply = lit(prefix == "reply")
    updated_at = utc_time(f"{prefix}_updated_at")
    recency_fields = [
        updated_at.alias("at"),
        is_reply.alias("is_reply"),
        *arrival_order(df),
    ]
    return df.withColumns(
        {
            "is_reply": is_reply,
            "author_id": col(author_id_column),
            "author_name": col(f"{prefix}_author"),
            "author_url": col(f"{prefix}_author_url"),
            "like_count": col(f"{prefix}_like_count").cast("long"),
            "published_at": utc_time(f"{prefix}_published_at"),
            "updated_at": updated_at,
            "recency": struct(*recency_fields, col(post_id_column).alias("post_id")),
        }
    )


def _build_comment_posts(staging: Staging) -> DataFrame:
    latest_df = staging.latest(VIDEO_COMMENTS)
    posts_df = _with_post_columns(
        latest_df, "comment", "comment_id", "comment_author_channel_id"
    )
    return posts_df.drop(
        *set(latest_df.columns) - {"comment_id", "channel_id", "video_id"}
    )


def _build_reply_posts(staging: Staging, comments_df: DataFrame) -> DataFrame:
    latest_df = staging.latest(VIDEO_REPLIES)
    posts_df = (
        _with_post_columns(latest_df, "reply", "reply_comment_id", "reply_channel_id")
        .withColumnsRenamed(
            {"reply_comment_id": "reply_id", "comment_id_parrent": "comment_id"}
        )
        .drop(*set(latest_df.columns) - {"reply_text_display"})
    )
    parents_df = comments_df.select(
        "comment_id", "channel_id", "video_id", lit(1).alias("parent")
    )
    return salted_join(
        posts_df, parents_df, ["comment_id"], "left", spread_by=["reply_id"]
    )


def _build_author_dimension(staging: Staging, posts_df: DataFrame) -> DataFrame:
    """Build one row per author. Partial aggregation before each shuffle handles author skew."""
    by_author = posts_df.dropna(subset="author_id").groupBy("author_id")
    reply_count = count_if("is_reply")
    totals_df = by_author.agg(
        max_by(struct("author_name", "author_url"), "recency").alias("newest"),
        (count("*") - reply_count).alias("comment_total"),
        reply_count.alias("reply_total"),
        (reply_count - count("parent")).alias("orphan_replies"),
        coalesce(F.sum("like_count"), lit(0)).alias("like_total"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    distinct_counts_df = by_author.agg(
        countDistinct("channel_id").alias("channel_total"),
        countDistinct("video_id").alias("video_total"),
    )
    channels_df = staging.rows(CHANNEL_OVERVIEW).select("channel_id").distinct()
    authors_df = totals_df.join(distinct_counts_df, "author_id")
    return authors_df.join(
        channels_df, col("author_id") == col("channel_id"), "left"
    ).select(
        "author_id",
        "newest.*",
        isnotnull("channel_id").alias("is_channel"),
        "comment_total",
        "reply_total",
        "orphan_replies",
        "channel_total",
        "video_total",
        "like_total",
        "first_published",
        "last_published",
    )
