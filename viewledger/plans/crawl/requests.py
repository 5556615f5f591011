"""Crawl request planning: which IDs each request covers and which it omits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    greatest,
    lit,
    sort_array,
    struct,
)

from viewledger.entities import (
    ALL_VIDEOS,
    CHANNEL_OVERVIEW,
    PLAYLIST,
    VIDEO_COMMENTS,
    VIDEO_DETAILS,
    VIDEO_REPLIES,
    Entity,
)
from viewledger.operators.joins import find_hot_keys, salted_join, union_all
from viewledger.operators.ordered import number_rows
from viewledger.operators.ranking import keep_first, top_n
from viewledger.plans.staging.tables import Staging, open_staging
from viewledger.sources.lake import arrival_order
from viewledger.sources.scratch import materialize
from viewledger.sources.warehouse import open_lake

PLAYLISTS_PER_PAGE = 25
VIDEOS_PER_REQUEST = 50

_TOTAL_COLUMNS = ["snapshot_days", "comment_total", "reply_total"]


def select_by_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored records for each upload of the channels tracked in the latest crawl.

    This follows the same foreign keys as the crawler: channel to uploads playlist, playlist to
    videos, video to details and comments, and comment to replies.
    """
    staging = open_staging(spark, data_dir)
    channels = staging.table(CHANNEL_OVERVIEW)
    tracked_channels = channels.filter(
        col("export_date") == staging.last_day(CHANNEL_OVERVIEW)
    )
    uploads = (
        staging.rows(ALL_VIDEOS).select("playlist_id", "video_id").dropna().distinct()
    )
    channel_uploads = salted_join(
        uploads, tracked_channels, ["playlist_id"], spread_by=["video_id"]
    )
    videos = materialize(channel_uploads.select("channel_id", "video_id"))
    totals = _stored_totals(staging, videos)
    hot_keys = find_hot_keys(videos, ["video_id"])
    joined = salted_join(
        videos, totals, ["video_id"], "left", spread_by=["channel_id"], hot=hot_keys
    )
    return joined.select("channel_id", "video_id", *_TOTAL_COLUMNS).fillna(
        0, _TOTAL_COLUMNS
    )


def _stored_totals(staging: Staging, videos: DataFrame) -> DataFrame:
    """Count the distinct snapshot days, comments and replies for each of the given videos."""

    def get_child_rows(
        parents: DataFrame, entity: Entity, foreign_key: str, parent_key: str
    ) -> DataFrame:
        keys = parents.select(col(parent_key).alias(foreign_key)).distinct()
        rows = staging.rows(entity).select(*dict.fromkeys([*entity.key, foreign_key]))
        return salted_join(rows, keys, [foreign_key], "left_semi", spread_by=entity.key)

    snapshots = get_child_rows(videos, VIDEO_DETAILS, "video_id", "video_id").distinct()
    comments = get_child_rows(videos, VIDEO_COMMENTS, "video_id", "video_id")
    threads = materialize(comments.select("comment_id", "video_id").distinct())
    replies = _count_replies_per_thread(
        get_child_rows(threads, VIDEO_REPLIES, "comment_id_parrent", "comment_id")
    )
    video_replies = salted_join(
        threads, replies, ["comment_id"], spread_by=["video_id"]
    )
    reply_total = coalesce(F.sum("count"), lit(0)) + countDistinct("reply_comment_id")
    totals = [
        snapshots.groupBy("video_id").agg(count("*").alias("snapshot_days")),
        threads.groupBy("video_id").agg(count("*").alias("comment_total")),
        video_replies.groupBy("video_id").agg(reply_total.alias("reply_total")),
    ]
    return (
        union_all(totals)
        .groupBy("video_id")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )


def _count_replies_per_thread(replies: DataFrame) -> DataFrame:
    """Pre-aggregate replies to a `count` per `comment_id`, reducing a large thread to one row.

    Dirty input can assign a reply to multiple threads, but it must still count once per video. Such
    replies are excluded from the counts and returned by `reply_comment_id` for each of their threads.
    """
    reply_key = ["reply_comment_id"]
    parent_id = col("comment_id_parrent").alias("comment_id")
    links = replies.select(*reply_key, parent_id).distinct()
    parent_counts = links.groupBy(reply_key).agg(
        F.min("comment_id").alias("home"), count("*").alias("homes")
    )
    reply_counts = (
        parent_counts.filter(col("homes") == 1)
        .groupBy(col("home").alias("comment_id"))
        .count()
    )
    multi_parent = parent_counts.filter(col("homes") > 1)
    hot_keys = find_hot_keys(multi_parent, reply_key, counted_in="homes")
    multi_parent_links = salted_join(
        links,
        multi_parent,
        reply_key,
        "left_semi",
        spread_by=["comment_id"],
        hot=hot_keys,
    )
    return union_all([reply_counts, multi_parent_links])


def first_n_per_channel(
    spark: SparkSession, data_dir: str, n: int = PLAYLISTS_PER_PAGE
) -> DataFrame:
    """Return each channel's first `n` playlists per crawl day, as an unpaginated request would.

    `playlists_cut` counts the channel's remaining playlists that day, which such a request omits.
    """
    crawl_key = ["channel_id", "export_date"]
    rows = open_lake(spark, data_dir).landed(PLAYLIST)
    deduplicated = keep_first(rows, [*crawl_key, "playlist_id"], arrival_order(rows))
    first_page = top_n(deduplicated, crawl_key, arrival_order(rows), n, "position_no")
    num_omitted = greatest(countDistinct("playlist_id") - n, lit(0)).alias(
        "playlists_cut"
    )
    omitted_counts = rows.groupBy(*crawl_key).agg(num_omitted)
    return first_page.select(*crawl_key, "playlist_id", "position_no").join(
        omitted_counts, crawl_key
    )


def video_request_batches(
    spark: SparkSession, data_dir: str, size: int = VIDEOS_PER_REQUEST
) -> DataFrame:
    """Batch each channel's uploads into requests of `size` IDs for the next video details crawl.

    Uploads come from each channel's latest crawl day and keep their original listing order.
    """
    crawl_key = ["playlist_id", "export_date"]
    rows = open_lake(spark, data_dir).landed(ALL_VIDEOS)
    order_cols = arrival_order(rows)
    crawls = rows.groupBy(*crawl_key).count()
    latest_crawls = keep_first(crawls, ["playlist_id"], [desc("export_date")])

    # Deduplicate each entry to its latest day first to keep earlier days out of the join.
    uploads = rows.dropna(subset="video_id").select(*crawl_key, "video_id", *order_cols)
    entries = keep_first(
        uploads, ["playlist_id", "video_id"], [desc("export_date"), *order_cols]
    )
    hot_keys = find_hot_keys(latest_crawls, crawl_key, counted_in="count")
    current = salted_join(
        entries,
        latest_crawls,
        crawl_key,
        "left_semi",
        spread_by=["video_id"],
        hot=hot_keys,
    )

    numbered = number_rows(current, ["playlist_id"], order_cols, "position")
    batch_no = ceil(col("position") / size).cast("int").alias("batch_no")
    sorted_videos = sort_array(collect_list(struct("position", "video_id")))
    return numbered.groupBy("playlist_id", batch_no).agg(
        count("*").cast("int").alias("video_count"),
        array_join(sorted_videos["video_id"], ",").alias("video_ids"),
    )
