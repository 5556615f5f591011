"""Ingest API response pages into the lake and load them into staging.

Each `ingest_` job returns its staging table. Any historical rows in the crawl folder are applied
first, followed by the rows extracted from the pages. Failed pages and rows with a missing key are
quarantined.

Every step skips data it has already written, so rerunning on the same warehouse resumes an
interrupted run and is a no-op after a completed one. Each of the two sources has its own file
watermark, and rows are loaded in order, so multiple batches produce the same tables as one.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewledger import entities
from viewledger.entities import Entity
from viewledger.plans.lake.landing import land_pages
from viewledger.plans.staging.batches import load_after_watermarks, screen_after_marks
from viewledger.session import run_concurrently
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.warehouse import Warehouse


def ingest(crawl: CrawlFolder, warehouse: Warehouse, tables: Sequence[Entity]) -> None:
    """Land the crawl folder's pages, load the tables, and only then advance their watermarks."""
    watermarks = _get_initial_watermarks(crawl, warehouse, tables)
    available_entities = [entity for entity in tables if crawl.has(entity.name)]

    validation_task = partial(
        screen_after_marks, crawl, warehouse, available_entities, watermarks
    )
    landing_task = partial(land_pages, warehouse, crawl.pages(), tables, watermarks)
    historical_batches, _ = run_concurrently(
        warehouse.spark, [validation_task, landing_task]
    )
    # Load both sources in one write, since a second write would have to reread the first's output.
    page_batches = load_after_watermarks(
        warehouse,
        warehouse,
        tables,
        watermarks,
        in_order=True,
        along_with=historical_batches,
    )

    file_watermarks = [batch.file_mark(crawl) for batch in historical_batches]
    file_watermarks += [batch.file_mark(warehouse) for batch in page_batches]
    warehouse.marks.advance(
        [*file_watermarks, *(batch.row_mark for batch in page_batches)]
    )


def _get_initial_watermarks(
    crawl: CrawlFolder, warehouse: Warehouse, tables: Sequence[Entity]
) -> dict[str, datetime]:
    """Return the warehouse's watermarks, falling back to the crawl folder's row watermarks.

    The crawl folder's file watermarks are ignored because they track a different staging area.
    """
    row_watermark_names = [entity.row_mark for entity in tables if entity.updated_at]
    crawl_watermarks = crawl.marks(row_watermark_names) if row_watermark_names else {}
    file_watermark_names = [
        lake.mark_name(entity) for lake in (crawl, warehouse) for entity in tables
    ]
    return crawl_watermarks | warehouse.marks.current(
        [*file_watermark_names, *row_watermark_names]
    )


def _ingest_entity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, entity: Entity
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    ingest(CrawlFolder(spark, data_dir), warehouse, [entity])
    return warehouse.staged(entity)


def ingest_channel_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage channel statistics, one row per channel and crawl date.

    The API reports only running totals, so these daily snapshots are the only record of growth.
    A later crawl on the same date overwrites the earlier one.
    """
    return _ingest_entity(spark, data_dir, warehouse_dir, entities.CHANNEL_OVERVIEW)


def ingest_all_videos(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the channels' uploads, one current row per video.

    Videos that are no longer listed are retained because fact rows still reference them.
    """
    return _ingest_entity(spark, data_dir, warehouse_dir, entities.ALL_VIDEOS)


def ingest_video_details(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage video statistics, one row per video and crawl date.

    ISO 8601 durations are converted to seconds. Counters keep their raw values.
    """
    return _ingest_entity(spark, data_dir, warehouse_dir, entities.VIDEO_DETAILS)


def ingest_video_comments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the comments created or updated since the row watermark.

    The key is the comment ID and update timestamp, so each edit adds a row. Duplicates from
    overlapping crawls are dropped, keeping the first occurrence.
    """
    return _ingest_entity(spark, data_dir, warehouse_dir, entities.VIDEO_COMMENTS)


def ingest_video_replies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the replies created or updated since their own row watermark.

    A reply does not change its parent comment's update timestamp, so the thread's age is ignored.
    """
    return _ingest_entity(spark, data_dir, warehouse_dir, entities.VIDEO_REPLIES)


def ingest_playlists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage one current row per playlist from all pages. Deleted playlists are retained."""
    return _ingest_entity(spark, data_dir, warehouse_dir, entities.PLAYLIST)


def ingest_video_playlists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the entries of all curated playlists, one row per video.

    The video dimension stores one playlist per video, so the most recently crawled one is kept.
    """
    return _ingest_entity(spark, data_dir, warehouse_dir, entities.VIDEO_PLAYLISTS)
