"""Load a batch of lake rows into its staging table using the table's load mode."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from viewledger.entities import Entity, LoadMode
from viewledger.functions.dates import to_utc_date
from viewledger.operators import loads
from viewledger.operators.joins import union_all
from viewledger.operators.layout import PartitionStats
from viewledger.plans.lake.quarantine import rejection_reason, quarantine_rows
from viewledger.plans.staging.tables import STORED_ORDER, stage_with_order_columns
from viewledger.session import map_concurrently
from viewledger.sources.lake import Lake, arrival_order
from viewledger.sources.marks import micros_to_datetime
from viewledger.sources.tables import StoredTable
from viewledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """Lake rows for one entity, with statistics from a single column-pruned scan.

    `first_edit` and `last_edit` are strings, as in staging, and cover only valid rows.
    `file_count` estimates the distinct (read task, day) pairs and affects only the file layout.
    """

    entity: Entity
    rows: DataFrame
    days: list[str]
    file_count: int
    row_count: int
    rejected_count: int
    newest_landing: datetime | None
    first_edit: str | None
    last_edit: str | None

    @classmethod
    def of(cls, entity: Entity, df: DataFrame) -> "Batch":
        """Create a batch, computing its statistics from the key and timestamp columns."""
        is_valid = rejection_reason(entity).isNull()
        updated_at = (
            when(is_valid, col(entity.updated_at)) if entity.updated_at else lit(None)
        )
        stats_df = df.withColumn("_task", spark_partition_id()).agg(
            sort_array(collect_set("export_date")).alias("days"),
            approx_count_distinct(xxhash64("_task", "export_date")).alias("file_count"),
            count("*").alias("row_count"),
            count_if(~is_valid).alias("rejected_count"),
            F.max(unix_micros("landed_at")).alias("newest_landing"),
            F.min(updated_at).alias("first_edit"),
            F.max(updated_at).alias("last_edit"),
        )
        stats = stats_df.first().asDict()
        stats["newest_landing"] = micros_to_datetime(stats["newest_landing"])
        # Filter on explicit dates so that later full-width scans can prune lake partitions.
        export_date = col("export_date")
        return cls(
            entity,
            df.filter(export_date.isin(stats["days"]) | export_date.isNull()),
            **stats
        )

    def together_with(self, other: "Batch") -> "Batch":
        """Union the valid rows of two sources into one batch for an `in_order` load."""
        if not (self.row_count and other.row_count):
            return self if self.row_count else other
        batches = (self, other)
        return Batch(
            self.entity,
            union_all(batch.sound_rows for batch in batches).fillna(
                {"from_page": False}
            ),
            days=sorted({*self.days, *other.days}),
            file_count=self.file_count + other.file_count,
            row_count=sum(batch.row_count - batch.rejected_count for batch in batches),
            rejected_count=0,
            # Landing timestamps are not comparable across sources.
            newest_landing=None,
            first_edit=min(
                (batch.first_edit for batch in batches if batch.first_edit),
                default=None,
            ),
            last_edit=max(
                (batch.last_edit for batch in batches if batch.last_edit), default=None
            ),
        )

    @property
    def sound_rows(self) -> DataFrame:
        """The rows that pass validation and can be staged."""
        return (
            self.rows.filter(rejection_reason(self.entity).isNull())
            if self.rejected_count
            else self.rows
        )

    def file_mark(self, lake: Lake) -> tuple[str, datetime | None]:
        """Return the source's file watermark name and this batch's latest landing timestamp."""
        return lake.mark_name(self.entity), self.newest_landing

    @property
    def row_mark(self) -> tuple[str, datetime | None]:
        """The row watermark name and this batch's latest update timestamp."""
        max_updated_at = (
            datetime.fromisoformat(self.last_edit) if self.last_edit else None
        )
        return self.entity.row_mark, max_updated_at


def load_history(
    table: StoredTable,
    df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
) -> None:
    """Merge lake rows into an SCD Type 2 table in arrival order, effective on their landing date."""
    arrival = array(*(col(name).cast("long") for name in arrival_order(df)))
    changes_df = df.withColumns(
        {"arrival": arrival, "start_date": to_utc_date("landed_at")}
    )
    loads.merge_history(
        table, changes_df, key, tracked_columns, ["landed_at", "arrival"]
    )


def validate_batch(warehouse: Warehouse, entity: Entity, df: DataFrame) -> Batch:
    """Validate lake rows and quarantine the invalid ones, without loading the valid ones."""
    batch = Batch.of(entity, df)
    if batch.rejected_count:
        quarantine_rows(warehouse, entity, batch.rows)
    logger.info(
        "%s: %d rows read, %d rejected",
        entity.staging_name,
        batch.row_count,
        batch.rejected_count,
    )
    return batch


def load_batch(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    in_order: bool = False,
    along_with: Batch | None = None,
) -> Batch:
    """Load lake rows using the entity's load mode, and quarantine invalid rows.

    By default, the batch is applied after all existing rows. With `in_order`, `load_order` sets
    the precedence of new and existing rows, so the result does not depend on batching or timing.
    A validated batch from another source can then be passed as `along_with` to share the write.

    The table is created if it does not exist. Every mode is idempotent, so replays are safe.
    """
    batch = validate_batch(warehouse, entity, df)
    table = warehouse.staging(entity)
    combined_batch = batch.together_with(along_with) if along_with else batch
    if combined_batch.row_count or not table.exists():
        _write(table, combined_batch, in_order)
    return batch


def _write(table: StoredTable, batch: Batch, in_order: bool) -> None:
    entity, key = batch.entity, batch.entity.key
    if entity.mode is LoadMode.HISTORY:
        tracked_columns = [name for name in entity.payload if name not in key]
        load_history(table, batch.sound_rows, key, tracked_columns)
        return

    # The upsert deduplicates snapshots itself, shuffling only the duplicate keys.
    is_snapshot = entity.mode is LoadMode.SNAPSHOT
    staged_df = stage_with_order_columns(
        batch.sound_rows, entity, reduce=not is_snapshot
    )
    if entity.mode is LoadMode.APPEND:
        updated_at_filter = None
        if entity.updated_at in key:
            updated_at_filter = col(entity.updated_at).between(
                batch.first_edit, batch.last_edit
            )
        if in_order:
            loads.append_in_order(
                table, staged_df, key, "arrival", within=updated_at_filter
            )
        else:
            loads.append_missing(table, staged_df, key, within=updated_at_filter)
    else:
        days, order_by = (batch.days, STORED_ORDER) if is_snapshot else (None, ())
        partition_stats = PartitionStats(
            batch.file_count, len(batch.days), batch.row_count
        )
        if in_order:
            loads.upsert_in_order(
                table, staged_df, key, "arrival", days, order_by, partition_stats
            )
        else:
            loads.upsert(table, staged_df, key, days, order_by, partition_stats)


def _read_after_watermark(
    lake: Lake, entity: Entity, marks: Mapping[str, datetime]
) -> DataFrame:
    return lake.landed(entity, marks.get(lake.mark_name(entity)))


def screen_after_marks(
    lake: Lake,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    marks: Mapping[str, datetime],
) -> list[Batch]:
    """Concurrently validate the rows that landed after each entity's file watermark."""

    def validate_entity(entity: Entity) -> Batch:
        return validate_batch(
            warehouse, entity, _read_after_watermark(lake, entity, marks)
        )

    return map_concurrently(warehouse.spark, validate_entity, entities)


def load_after_watermarks(
    lake: Lake,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    marks: Mapping[str, datetime],
    in_order: bool = False,
    along_with: Sequence[Batch] = (),
) -> list[Batch]:
    """Concurrently load the rows that landed after each entity's file watermark.

    Watermarks are not advanced. `along_with` holds at most one validated batch per entity, which
    is loaded in the same write.
    """
    validated_batches = {batch.entity: batch for batch in along_with}

    def load_entity(entity: Entity) -> Batch:
        df = _read_after_watermark(lake, entity, marks)
        return load_batch(
            warehouse, entity, df, in_order, validated_batches.get(entity)
        )

    return map_concurrently(warehouse.spark, load_entity, entities)
