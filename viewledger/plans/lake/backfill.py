"""Backfill a warehouse's lake with the full crawl history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    lower,
    max_by,
    size,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from viewledger.entities import ENTITIES, Entity
from viewledger.functions.dates import date_key_to_date
from viewledger.functions.hashing import row_hash
from viewledger.operators.joins import union_labelled
from viewledger.operators.layout import PartitionStats, can_write_in_place
from viewledger.plans.lake.landing import land, land_pages
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.lake import arrival_order, collect_distinct_days
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.warehouse import Warehouse


def backfill_lake(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land all historical crawls and all pages in one lake, and summarize each id's history.

    The daily run lands only pages, so until this has run, lake reports such as `vanished_videos`
    do not cover historical crawls. No watermark applies and only exact duplicates are dropped, so
    batches may arrive in any order and more than once. Failed pages are quarantined.

    Returns, per table and id, the row count, the number of rows from pages, the days on which the
    id was seen and the hash of its latest row.
    """
    crawl = CrawlFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    arrival_defaults = {"from_page": lit(False), "item_no": lit(0), "reply_no": lit(0)}
    available_entities = [entity for entity in ENTITIES if crawl.has(entity.name)]
    if historical_dfs := {
        entity: crawl.landed(entity).withColumns(arrival_defaults)
        for entity in available_entities
    }:
        combined_df = union_labelled(
            {entity.name: historical_dfs[entity] for entity in historical_dfs},
            "table_name",
        )
        last_updated = F.max("landed_at").alias("last_updated")
        by_task = combined_df.groupBy(
            "table_name", "export_date", spark_partition_id().alias("task")
        )
        task_stats = materialize(
            by_task.agg(last_updated, count("*").alias("row_count"))
        )
        land(
            warehouse,
            historical_dfs,
            collect_distinct_days(task_stats),
            _get_shuffle_free_entities(historical_dfs, task_stats),
        )
        warehouse.backfills.upsert(task_stats)
        delete_materialized(task_stats)
    land_pages(warehouse, crawl.pages(), ENTITIES, marks={})

    occurrences = {
        entity.name: _select_occurrences(warehouse.landed(entity), entity)
        for entity in ENTITIES
    }
    return _summarize_occurrences(union_labelled(occurrences, "table_name"))


def _get_shuffle_free_entities(
    historical_dfs: Mapping[Entity, DataFrame], task_stats: DataFrame
) -> list[Entity]:
    """Return the entities writable without a shuffle, based on row counts per task and day."""
    day_count = size(collect_set("export_date"))
    totals = task_stats.groupBy("table_name").agg(
        count("*"), day_count, F.sum("row_count")
    )
    stats_by_table = {
        name: PartitionStats(*counts) for name, *counts in totals.collect()
    }
    return [
        entity
        for entity, df in historical_dfs.items()
        if can_write_in_place(
            df, "export_date", stats_by_table.get(entity.name, PartitionStats(0, 0, 0))
        )
    ]


def _select_occurrences(df: DataFrame, entity: Entity) -> DataFrame:
    return df.select(
        col(entity.id).alias("row_id"),
        date_key_to_date("export_date").alias("day"),
        *arrival_order(df),
        # Convert the hash to binary to halve its size in the shuffle.
        unhex(row_hash(entity.staged_columns)).alias("digest"),
    )


def _summarize_occurrences(occurrences: DataFrame) -> DataFrame:
    """Aggregate by table and id in one shuffle. Each id's set of days is bounded by the date range."""
    day = col("day")
    sort_key = when(day.isNotNull(), struct(day, *arrival_order(occurrences)))
    return occurrences.groupBy("table_name", "row_id").agg(
        count("*").alias("row_count"),
        count_if("from_page").alias("crawled_rows"),
        (size(collect_set(day)) + bool_or(day.isNull()).cast("long")).alias(
            "days_seen"
        ),
        F.min(day).alias("first_seen"),
        F.max(day).alias("last_seen"),
        lower(F.hex(max_by("digest", sort_key))).alias("last_hash"),
    )
