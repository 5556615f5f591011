"""Incremental loads from the lake into staging.

Every load mode is idempotent, and watermarks advance only after the tables are written, so a run
interrupted at any point can be resumed by rerunning it.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from viewledger.entities import ENTITIES, ENTITY_BY_NAME, Entity, LoadMode
from viewledger.operators.joins import union_all
from viewledger.plans.staging.batches import Batch, load_after_watermarks, load_batch
from viewledger.session import map_concurrently
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.files import create_literal_df
from viewledger.sources.lake import Lake
from viewledger.sources.marks import INITIAL_WATERMARK, filter_up_to_watermark
from viewledger.sources.warehouse import Warehouse

_BATCH_REPORT_SCHEMA = (
    "table_name string, load_mode string, old_mark timestamp, rows_read long, rows_rejected long,"
    " new_mark timestamp"
)


def run_incremental_load(
    lake: Lake, warehouse: Warehouse, entities: Sequence[Entity]
) -> list[Batch]:
    """Load the rows that landed after each entity's file watermark, then advance the watermarks."""
    watermarks = warehouse.marks.current(
        [lake.mark_name(entity) for entity in entities]
    )
    batches = load_after_watermarks(lake, warehouse, entities, watermarks)
    warehouse.marks.advance(batch.file_mark(lake) for batch in batches)
    return batches


def load_table(
    lake: Lake, warehouse: Warehouse, table: str, key: Sequence[str], mode: str
) -> Batch:
    """Incrementally load one table with the given key and load mode.

    The target table is `warehouse.staging(batch.entity)`. An unknown mode or key column raises
    before anything is written, leaving the watermarks unchanged.
    """
    (batch,) = run_incremental_load(
        lake, warehouse, [ENTITY_BY_NAME[table].loaded_as(mode, key)]
    )
    return batch


def load_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load all seven staging tables and return load metrics per table.

    A new warehouse is first bootstrapped from the crawl folder's checkpoints: its tables are
    created from the rows up to those watermarks. A rerun without new data reads no rows.
    """
    crawl = CrawlFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    watermarks = (
        dict.fromkeys(ENTITY_BY_NAME, INITIAL_WATERMARK)
        | crawl.marks()
        | warehouse.marks.current()
    )

    def bootstrap_table(entity: Entity) -> DataFrame:
        table = warehouse.staging(entity)
        if not table.exists():
            load_batch(
                warehouse,
                entity,
                filter_up_to_watermark(crawl.landed(entity), watermarks[entity.name]),
            )
        return table.read()

    before_dfs = map_concurrently(spark, bootstrap_table, ENTITIES)
    batches = load_after_watermarks(crawl, warehouse, ENTITIES, watermarks)
    report_df = _build_batch_report(spark, batches, watermarks)
    warehouse.marks.upsert(report_df.withColumnRenamed("new_mark", "last_updated"))

    counts_df = _compute_table_counts(warehouse, batches, before_dfs)
    columns = [
        *report_df.drop("new_mark").columns,
        *counts_df.drop("table_name").columns,
        "new_mark",
    ]
    return report_df.join(counts_df, "table_name", "left").fillna(0).select(columns)


def _build_batch_report(
    spark: SparkSession, batches: Sequence[Batch], watermarks: Mapping[str, datetime]
) -> DataFrame:
    """Return each batch's row counts along with its table's old and new watermarks."""
    rows = []
    for batch in batches:
        name = batch.entity.name
        old_watermark = watermarks[batch.entity.name]
        counts = (batch.row_count, batch.rejected_count)
        rows.append(
            (
                name,
                batch.entity.mode,
                old_watermark,
                *counts,
                batch.newest_landing or old_watermark,
            )
        )
    return create_literal_df(spark, StructType.fromDDL(_BATCH_REPORT_SCHEMA), rows)


def _compute_table_counts(
    warehouse: Warehouse, batches: Sequence[Batch], before_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Compute `rows_before`, `rows_after` and `keys_updated` for each table.

    An upserted key that did not add a row must have updated one, so no join is needed.
    """
    tagged_dfs = []
    for batch, before_df in zip(batches, before_dfs, strict=True):
        entity = batch.entity
        dfs_by_tag = {"before": before_df, "after": warehouse.staging(entity).read()}
        if entity.mode is not LoadMode.APPEND:
            dfs_by_tag["upserted"] = batch.sound_rows.select(*entity.key).distinct()
        table_name = lit(entity.name).alias("table_name")
        tagged_dfs += [
            df.select(table_name, lit(tag).alias("part"))
            for tag, df in dfs_by_tag.items()
        ]

    rows_before, rows_after, keys_upserted = (
        count_if(col("part") == tag) for tag in ("before", "after", "upserted")
    )
    keys_updated = when(
        keys_upserted > 0, keys_upserted - (rows_after - rows_before)
    ).otherwise(0)
    grouped_by_table = union_all(tagged_dfs).groupBy("table_name")
    return grouped_by_table.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        keys_updated.alias("keys_updated"),
    )
