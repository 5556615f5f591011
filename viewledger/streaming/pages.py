"""Streaming ingestion of response pages into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct

from viewledger.entities import ENTITIES
from viewledger.operators.joins import union_labelled
from viewledger.plans.lake.landing import land_pages
from viewledger.plans.lake.quarantine import page_quarantine
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.runner import StreamRun


def stream_pages_to_lake(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream page items into their lake folders and quarantine failed pages.

    No watermark is applied and no item is dropped; downstream loads reject rows they cannot stage.
    Pages are deduplicated within and across batches. Returns the row count and distinct ID count
    per folder and date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = StreamRun(CrawlFolder(spark, data_dir), warehouse, "pages_to_lake")

    def land_batch(batch_df: DataFrame, _: int) -> None:
        land_pages(warehouse, batch_df, ENTITIES, marks={})

    run.drain(run.pages(), land_batch)
    ids_by_folder = {
        entity.name: _select_ids(warehouse.landed(entity), entity.id)
        for entity in ENTITIES
    }
    ids_by_folder["quarantine"] = _select_ids(
        page_quarantine(warehouse).read(), "page_id"
    )
    grouped = union_labelled(ids_by_folder, "folder").groupBy("folder", "export_date")
    return grouped.agg(
        count("*").alias("row_count"), countDistinct("id").alias("key_count")
    )


def _select_ids(df: DataFrame, id_column: str) -> DataFrame:
    return df.select("export_date", col(id_column).cast("string").alias("id"))
