"""Read-only queries that flatten the crawler's API response pages into rows.

Invalid pages are filtered out, and pages delivered more than once are deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.types import StringType

from viewledger import entities
from viewledger.entities import VIDEO_COMMENTS, VIDEO_REPLIES, Entity
from viewledger.functions.casts import utc_time
from viewledger.operators.ranking import drop_exact_duplicates, keep_first, keep_last
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.marks import is_after_watermark, filter_updated_posts
from viewledger.sources.pages import (
    POSITION_COLUMNS,
    REQUEST_KEY_COLUMNS,
    flatten,
    get_valid_pages,
    parse_entity_pages,
    parse_pages,
)

_TOP_COMMENT_PATH = "snippet.topLevelComment.snippet"
# Columns shared by comments and replies, mapped to their paths within the snippet.
_POST_PATHS = {
    "author_channel_id": "authorChannelId.value",
    "text_display": "textDisplay",
    "like_count": "likeCount",
    "published_at": "publishedAt",
    "updated_at": "updatedAt",
}


def scan_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item in each valid page, with its ID and embedded reply count.

    Use this to trace a staged row back to its source response, for any endpoint.
    """
    field_types = {"id": StringType(), "replies.comments[].id": StringType()}
    pages = get_valid_pages(
        parse_pages(CrawlFolder(spark, data_dir).pages(), field_types)
    )
    # Deduplicate after parsing so that only the IDs are shuffled.
    deduplicated = drop_exact_duplicates(
        pages.select("page_id", *REQUEST_KEY_COLUMNS, "export_date", "items"),
        ["page_id"],
    )
    return deduplicated.select(
        "*", posexplode("items").alias("item_no", "item")
    ).select(
        "page_id",
        "item_no",
        *REQUEST_KEY_COLUMNS,
        "export_date",
        col("item.id").alias("item_id"),
        coalesce(array_size("item.replies.comments"), lit(0)).alias("reply_items"),
    )


def _read_crawled_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's flattened rows, each with its source page and position in that page."""
    rows = flatten(
        parse_entity_pages(CrawlFolder(spark, data_dir).pages(), entity), entity
    )
    deduplicated = drop_exact_duplicates(rows, POSITION_COLUMNS)
    return deduplicated if entity.nested_in else deduplicated.drop("reply_no")


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawled channel item, including those a load would drop or overwrite."""
    return _read_crawled_rows(spark, data_dir, entities.CHANNEL_OVERVIEW)


def flatten_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawled video item, with its duration in seconds."""
    return _read_crawled_rows(spark, data_dir, entities.VIDEO_DETAILS)


def flatten_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawled playlist item, across all pages of a paginated response."""
    return _read_crawled_rows(spark, data_dir, entities.PLAYLIST)


def flatten_playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flattened items of all uploads playlists and curated playlists."""
    uploads = _read_crawled_rows(spark, data_dir, entities.ALL_VIDEOS)
    curated = _read_crawled_rows(spark, data_dir, entities.VIDEO_PLAYLISTS)
    return uploads.withColumn("is_upload", lit(True)).unionByName(
        curated.withColumn("is_upload", lit(False))
    )


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawled occurrence of a top-level comment."""
    return _read_crawled_rows(spark, data_dir, VIDEO_COMMENTS)


def flatten_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawled occurrence of a reply embedded in a comment thread."""
    return _read_crawled_rows(spark, data_dir, VIDEO_REPLIES)


def flatten_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest crawled record of each comment and reply in a single typed table.

    No watermark is applied, which suits a channel's initial crawl. Replies inherit their thread's
    `video_id`.
    """
    parsed = parse_entity_pages(
        CrawlFolder(spark, data_dir).pages(), VIDEO_COMMENTS, VIDEO_REPLIES
    )
    pages = get_valid_pages(parsed).filter(col("endpoint") == VIDEO_COMMENTS.endpoint)
    threads = pages.select("page_id", posexplode("items").alias("item_no", "item"))

    # Position 0 is the top-level comment, so a single scan yields both comments and replies.
    positions = sequence(lit(0), coalesce(array_size("item.replies.comments"), lit(0)))
    reply = get("item.replies.comments", col("reply_no") - 1)
    exploded = threads.withColumn("reply_no", explode(positions)).withColumn(
        "reply", reply
    )
    is_reply = col("reply_no") > 0

    def get_post_field(reply_path: str, thread_path: str) -> Column:
        return when(is_reply, col(f"reply.{reply_path}")).otherwise(
            col(f"item.{thread_path}")
        )

    posts = exploded.select(
        when(is_reply, "reply").otherwise("comment").alias("kind"),
        get_post_field("id", "id").alias("post_id"),
        col("reply.snippet.parentId").alias("parent_id"),
        col("item.snippet.videoId").alias("video_id"),
        *(
            get_post_field(f"snippet.{path}", f"{_TOP_COMMENT_PATH}.{path}").alias(name)
            for name, path in _POST_PATHS.items()
        ),
        *POSITION_COLUMNS,
    )
    latest_posts = keep_last(
        posts.dropna(subset="post_id"), ["kind", "post_id"], POSITION_COLUMNS
    )
    timestamp_columns = {
        name: utc_time(name) for name in ("published_at", "updated_at")
    }
    return latest_posts.withColumns(timestamp_columns).drop(*POSITION_COLUMNS)


def comments_since_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each comment version newer than the row watermark.

    These are the candidate rows for the next load into staging.
    """
    crawl = CrawlFolder(spark, data_dir)
    comments = flatten(
        parse_entity_pages(crawl.pages(), VIDEO_COMMENTS), VIDEO_COMMENTS
    )
    updated_comments = filter_updated_posts(comments, VIDEO_COMMENTS, crawl.marks())
    return keep_first(updated_comments, VIDEO_COMMENTS.key, POSITION_COLUMNS).drop(
        *POSITION_COLUMNS
    )


def replies_since_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply versions newer than their row watermark, with occurrence counts.

    If `parent_is_new` is false, a crawl that only reads new or edited threads would miss the reply.
    """
    crawl = CrawlFolder(spark, data_dir)
    watermarks = crawl.marks()
    parsed = parse_entity_pages(crawl.pages(), VIDEO_COMMENTS, VIDEO_REPLIES)
    replies = flatten(
        parsed, VIDEO_REPLIES, thread_edit=f"{_TOP_COMMENT_PATH}.updatedAt"
    )
    in_new_thread = is_after_watermark(
        utc_time("thread_edit"), watermarks.get(VIDEO_COMMENTS.row_mark)
    )
    return (
        drop_exact_duplicates(
            filter_updated_posts(replies, VIDEO_REPLIES, watermarks), POSITION_COLUMNS
        )
        .groupBy(
            "reply_comment_id", utc_time("reply_updated_at").alias("reply_updated_at")
        )
        .agg(
            F.min("comment_id_parrent").alias("comment_id_parrent"),
            count("*").alias("sightings"),
            (count_if(in_new_thread) > 0).alias("parent_is_new"),
        )
    )
