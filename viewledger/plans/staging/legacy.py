"""Load staging tables from a legacy-layout lake, incrementally by file modification time."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, isnull, lit, unix_micros, when

from viewledger.entities import Entity
from viewledger.functions.hashing import row_hash
from viewledger.operators.joins import union_all, union_labelled
from viewledger.plans.lake.quarantine import row_quarantine, append_to_quarantine
from viewledger.plans.staging.batches import Batch, load_batch
from viewledger.session import map_concurrently
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.legacy_lake import LOG_ROW_COLUMNS, LegacySource, WriteLog
from viewledger.sources.marks import INITIAL_WATERMARK, micros_to_datetime
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.warehouse import METADATA_COLUMN_TYPES, Warehouse

logger = logging.getLogger(__name__)


def load_legacy_files(
    warehouse: Warehouse, sources: Mapping[Entity, LegacySource]
) -> list[Batch]:
    """Load each entity's files modified after its watermark, then advance the watermarks.

    Each entity defines its key and load mode; see `Entity.loaded_as`. Undated and unreadable files
    do not fail the load and are recorded in the `<table>_files` quarantine table. Rows from an
    undated file are loaded with a null export date, or quarantined if the date is part of the key.
    """
    watermark_names = {
        entity: source.mark_name(entity) for entity, source in sources.items()
    }
    watermarks = warehouse.marks.current(list(watermark_names.values()))

    def load_entity(entity: Entity) -> Batch:
        source = sources[entity]
        watermark = watermarks.get(watermark_names[entity], INITIAL_WATERMARK)
        max_modified_at = _quarantine_invalid_files(
            warehouse, entity, source.files(entity, watermark)
        )
        batch = load_batch(warehouse, entity, source.landed(entity, watermark))
        return replace(batch, newest_landing=max_modified_at)

    batches = map_concurrently(warehouse.spark, load_entity, sources)
    warehouse.marks.advance(batch.file_mark(sources[batch.entity]) for batch in batches)
    return batches


def load_legacy_lake(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the files in the object store's write log and trace each row to its source write.

    Run 1 reads the store as of each table's checkpoint, and run 2 reads its current state. A file
    overwritten between the runs is reloaded; rows found only in its old version are retained.
    Returns the lineage of `staged` rows and of rows `quarantined` for a null key column.
    """
    crawl = CrawlFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    log_path = crawl.path("lake_objects")
    watermarks = crawl.marks()
    # Update timestamps in legacy files were never validated, so only a null key rejects a row.
    cutoffs = {
        replace(entity, updated_at=None): watermarks.get(entity.name, INITIAL_WATERMARK)
        for entity in LOG_ROW_COLUMNS
    }
    load_legacy_files(
        warehouse,
        {
            entity: WriteLog(spark, log_path, cutoff)
            for entity, cutoff in cutoffs.items()
        },
    )
    load_legacy_files(warehouse, dict.fromkeys(cutoffs, WriteLog(spark, log_path)))
    return union_all(
        _build_row_lineage(warehouse, entity, cutoff)
        for entity, cutoff in cutoffs.items()
    )


def _quarantine_invalid_files(
    warehouse: Warehouse, entity: Entity, files_df: DataFrame
) -> datetime | None:
    """Quarantine undated and unreadable files; return the latest modification time of all files."""
    reason = when(~col("is_readable"), "unreadable").when(
        isnull("export_date"), "undated"
    )
    files_df = materialize(
        files_df.withColumn("problem", reason).drop("is_readable", "export_date")
    )
    invalid_count, max_modified_micros = files_df.agg(
        count("problem"), F.max(unix_micros("last_modified"))
    ).first()
    if invalid_count:
        logger.warning(
            "%s: %d files are undated or unreadable", entity.name, invalid_count
        )
        table = warehouse.quarantine(f"{entity.staging_name}_files", files_df.schema)
        append_to_quarantine(table, files_df.dropna(subset="problem"), files_df.columns)
    delete_materialized(files_df)
    return micros_to_datetime(max_modified_micros)


def _build_row_lineage(
    warehouse: Warehouse, entity: Entity, first_run_cutoff: datetime
) -> DataFrame:
    string_fields = [f"{name} string" for name in entity.staged_columns]
    parsed_row = from_json(
        "row",
        ", ".join(
            [*string_fields, f"source_file {METADATA_COLUMN_TYPES['source_file']}"]
        ),
    )
    quarantined_df = (
        row_quarantine(warehouse, entity)
        .read()
        .select(parsed_row.alias("row"))
        .select("row.*")
    )
    dfs_by_outcome = {
        "staged": warehouse.staging(entity).read(),
        "quarantined": quarantined_df.withColumn(
            "row_hash", row_hash(entity.staged_columns)
        ),
    }
    is_first_run = col("source_file.last_modified") <= lit(first_run_cutoff)
    return union_labelled(dfs_by_outcome, "outcome").select(
        "source_file.write_no",
        col("source_file.row_no").cast("int").alias("row_no"),
        lit(entity.name).alias("table_name"),
        "source_file.bucket_name",
        "source_file.file_key",
        when(is_first_run, 1).otherwise(2).alias("run_no"),
        col(entity.id).alias("row_id"),
        "export_date",
        "row_hash",
        "outcome",
    )
