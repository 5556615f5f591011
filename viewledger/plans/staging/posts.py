"""Ingest comments and replies using a row-level watermark per channel.

With a global watermark, a channel added later would lose every post older than the other channels'
latest post. Here a new channel starts without a watermark, so its full history is loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from viewledger.entities import VIDEO_COMMENTS, VIDEO_REPLIES, Entity
from viewledger.functions.casts import utc_time
from viewledger.operators import loads
from viewledger.operators.joins import salted_join, union_labelled
from viewledger.plans.lake.landing import to_lake_rows, land
from viewledger.plans.lake.quarantine import (
    rejection_reason,
    quarantine_pages,
    quarantine_rows,
)
from viewledger.plans.staging.batches import load_batch
from viewledger.plans.staging.incremental import run_incremental_load
from viewledger.plans.staging.tables import LakeStaging, stage
from viewledger.session import map_concurrently
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.lake import collect_distinct_days
from viewledger.sources.pages import flatten, parse_entity_pages
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.warehouse import Warehouse

_POST_ENTITIES = {"comment": VIDEO_COMMENTS, "reply": VIDEO_REPLIES}
_WATERMARK_SCHEMA = "owner string, mark timestamp"
_JOURNAL_SCHEMA = (
    "post_id string, updated_at timestamp, channel_id string, export_date string, row_hash string,"
    " old_mark timestamp, new_mark timestamp"
)


class _PostWatermarkStore:
    """Watermarks by channel (`owner`) and a journal of ingested versions for one post type."""

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        self.warehouse = warehouse
        self.entity = entity
        self.marks = warehouse.table(
            "control", f"{entity.name}_marks", StructType.fromDDL(_WATERMARK_SCHEMA)
        )
        self.journal = warehouse.table(
            "control", f"{entity.name}_journal", StructType.fromDDL(_JOURNAL_SCHEMA)
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize each channel's watermark to its latest update time in earlier crawls."""
        self.marks.create_if_absent(self._newest(history_df))

    def passing(self, pages_df: DataFrame) -> DataFrame:
        """Quarantine invalid posts in parsed pages and return valid ones newer than `old_mark`."""
        posts_df = to_lake_rows(
            flatten(pages_df, self.entity, owner="snippet.channelId")
        )
        quarantine_rows(self.warehouse, self.entity, posts_df.drop("owner"))
        valid_df = posts_df.filter(rejection_reason(self.entity).isNull())
        joined_df = _join_channel_watermarks(
            valid_df, self.marks.read().toDF("owner", "old_mark"), self.entity
        )
        is_processed = utc_time(self.entity.updated_at) <= col("old_mark")
        return materialize(joined_df.filter(~is_processed.eqNullSafe(True)))

    def load(self, new_posts_df: DataFrame) -> None:
        """Load missing post versions into staging, then advance the watermarks.

        The journal is written first: after an interrupted run, staging alone could no longer show
        which versions were new.
        """
        entity = self.entity
        new_watermarks_df = self._newest(new_posts_df)
        updated_at_range = new_posts_df.agg(
            F.min(entity.updated_at), F.max(entity.updated_at)
        ).first()
        existing_df = self.warehouse.staged(entity).filter(
            col(entity.updated_at).between(*updated_at_range)
        )
        incoming_df = stage(new_posts_df, entity, "owner", "old_mark")
        inserts_df = _join_channel_watermarks(
            incoming_df.join(existing_df, list(entity.key), "left_anti"),
            new_watermarks_df,
            entity,
        )
        version_columns = [entity.id, utc_time(entity.updated_at)]
        journal_df = inserts_df.select(
            *version_columns, "owner", "export_date", "row_hash", "old_mark", "mark"
        )
        journal_df = journal_df.toDF(*self.journal.schema.names)
        loads.append_missing(self.journal, journal_df, ["post_id", "updated_at"])
        load_batch(
            self.warehouse,
            entity,
            new_posts_df.withColumn("landed_at", current_timestamp()),
        )
        loads.upsert(self.marks, new_watermarks_df, ["owner"])

    def _newest(self, posts_df: DataFrame) -> DataFrame:
        max_updated_at = F.max(utc_time(self.entity.updated_at)).alias("mark")
        return posts_df.dropna(subset="owner").groupBy("owner").agg(max_updated_at)


def ingest_posts_per_channel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest comments and replies in daily batches using per-channel watermarks.

    Staging and the watermarks are initialized from earlier crawls. Each day of pages is one run:
    posts updated after their channel's watermark are written to the lake and staging, then the
    watermark advances. Posts without a channel have no watermark. Returns the inserted versions,
    each with its channel's old and new watermark. Reruns are idempotent, even after a partial run.
    """
    crawl = CrawlFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stores = {
        kind: _PostWatermarkStore(warehouse, entity)
        for kind, entity in _POST_ENTITIES.items()
    }
    if all(crawl.has(entity.name) for entity in _POST_ENTITIES.values()):
        run_incremental_load(crawl, warehouse, list(_POST_ENTITIES.values()))
        history_by_kind = _with_owner_channels(LakeStaging(crawl))
        map_concurrently(
            spark, lambda kind: stores[kind].start_from(history_by_kind[kind]), stores
        )

    pages_df = materialize(parse_entity_pages(crawl.pages(), *_POST_ENTITIES.values()))
    quarantine_pages(warehouse, pages_df)
    for day in collect_distinct_days(pages_df):
        _ingest_posts(
            warehouse,
            list(stores.values()),
            pages_df.filter(col("export_date") == day),
            day,
        )
    delete_materialized(pages_df)
    return union_labelled(
        {kind: store.journal.read() for kind, store in stores.items()}, "kind"
    )


def _ingest_posts(
    warehouse: Warehouse,
    stores: list[_PostWatermarkStore],
    pages_df: DataFrame,
    day: str,
) -> None:
    spark = warehouse.spark
    new_posts = dict(
        zip(
            stores,
            map_concurrently(spark, lambda store: store.passing(pages_df), stores),
        )
    )
    pending_stores = [store for store in stores if not new_posts[store].isEmpty()]
    land(warehouse, {store.entity: new_posts[store] for store in pending_stores}, [day])
    map_concurrently(spark, lambda store: store.load(new_posts[store]), pending_stores)
    delete_materialized(*new_posts.values())


def _with_owner_channels(staging: LakeStaging) -> dict[str, DataFrame]:
    """Return earlier posts with their channel. Replies use the parent comment's latest version."""
    parents_df = staging.latest(VIDEO_COMMENTS).select("comment_id", "channel_id")
    replies_df = salted_join(
        staging.rows(VIDEO_REPLIES),
        parents_df.toDF("comment_id_parrent", "owner"),
        ["comment_id_parrent"],
        spread_by=["reply_comment_id"],
    )
    comments_df = staging.rows(VIDEO_COMMENTS).withColumnRenamed("channel_id", "owner")
    return {"comment": comments_df, "reply": replies_df}


def _join_channel_watermarks(
    posts_df: DataFrame, watermarks_df: DataFrame, entity: Entity
) -> DataFrame:
    return salted_join(
        posts_df, watermarks_df, ["owner"], "left", spread_by=[entity.id]
    )
