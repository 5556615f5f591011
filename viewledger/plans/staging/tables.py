"""Staging tables for models and reports, read from the warehouse or derived from the lake."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StringType, StructType

from viewledger.entities import Entity, LoadMode
from viewledger.operators.loads import to_staging_schema
from viewledger.operators.ranking import keep_first, keep_last
from viewledger.sources.files import exists, create_literal_df
from viewledger.sources.lake import Lake, arrival_order
from viewledger.sources.tables import StoredTable
from viewledger.sources.warehouse import (
    METADATA_COLUMN_TYPES,
    STAGING,
    Warehouse,
    open_lake,
)

# Metadata columns that sort staged rows the same way `load_order` sorts lake rows.
STORED_ORDER = ("source_file", "arrival")


def load_order(df: DataFrame, entity: Entity) -> list[str]:
    """Return the columns that sort an entity's lake rows in the order a load applies them."""
    date_columns = [] if entity.mode is LoadMode.APPEND else ["export_date"]
    candidate_columns = [
        "source_file",
        "from_page",
        *date_columns,
        "arrival_no",
        "item_no",
        "reply_no",
    ]
    return [name for name in candidate_columns if name in df.columns]


def stage(df: DataFrame, entity: Entity, *extra_columns: str) -> DataFrame:
    """Deduplicate lake rows by key and apply the staging schema. Rows with a null key are dropped.

    Append mode keeps the first row in `load_order`; all other modes keep the last.
    """
    deduplicate = keep_first if entity.mode is LoadMode.APPEND else keep_last
    deduplicated_df = deduplicate(
        df.dropna(subset=list(entity.key)), entity.key, load_order(df, entity)
    )
    return to_staging_schema(deduplicated_df, entity.staged_columns, *extra_columns)


def stage_with_order_columns(
    df: DataFrame, entity: Entity, reduce: bool = True
) -> DataFrame:
    """Like `stage`, but add the metadata columns that later loads use to order rows.

    If `reduce` is false, duplicate keys are retained for the load to resolve by `STORED_ORDER`.
    """
    order_columns = load_order(df, entity)

    def get_column_or_default(name: str) -> Column:
        return (
            col(name)
            if name in order_columns
            else lit(False if name == "from_page" else None)
        )

    arrival_fields = ("from_page", "export_date", "arrival_no", "item_no", "reply_no")
    metadata_exprs = {
        "arrival": struct(*map(get_column_or_default, arrival_fields)),
        "source_file": get_column_or_default("source_file"),
    }
    metadata_columns = [
        metadata_exprs[name].cast(data_type).alias(name)
        for name, data_type in METADATA_COLUMN_TYPES.items()
    ]
    extra_columns = [name for name in order_columns if name != "export_date"]
    if reduce:
        staged_df = stage(df, entity, *extra_columns)
    else:
        staged_df = to_staging_schema(
            df.dropna(subset=list(entity.key)), entity.staged_columns, *extra_columns
        )
    return staged_df.select(*entity.staged_columns, "row_hash", *metadata_columns)


class Staging(ABC):
    """Read access to the seven staging tables at three levels of deduplication.

    Deduplicating lake rows requires a shuffle, so callers should use the lowest level they need.
    """

    @abstractmethod
    def rows(self, entity: Entity) -> DataFrame:
        """Return all available rows, which may include duplicate keys."""

    @abstractmethod
    def table(self, entity: Entity) -> DataFrame:
        """Return one row per key, with string columns."""

    @abstractmethod
    def days(self, entity: Entity) -> DataFrame:
        """Return the distinct `export_date` values of a snapshot table."""

    def latest(self, entity: Entity) -> DataFrame:
        """Return the latest row per id, by update time or, for fully crawled tables, crawl date."""
        df = self.rows(entity).dropna(subset=entity.id)
        order_columns = [entity.updated_at or "export_date", *arrival_order(df)]
        return keep_last(df, [entity.id], order_columns)

    def last_day(self, entity: Entity) -> Column:
        """Return the maximum `export_date` as a scalar subquery that supports filter pushdown."""
        return self.days(entity).agg(F.max("export_date")).scalar()

    def first_and_last_day(self, entity: Entity) -> tuple[str | None, str | None]:
        """Collect the min and max `export_date`, since two subqueries would not be pushed down."""
        return tuple(
            self.days(entity).agg(F.min("export_date"), F.max("export_date")).first()
        )


class StoredStaging(Staging):
    """Staging tables persisted in a warehouse and maintained by the loads."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def rows(self, entity: Entity) -> DataFrame:
        return self.table(entity)

    def table(self, entity: Entity) -> DataFrame:
        return self._stored(entity).read().drop(*METADATA_COLUMN_TYPES)

    def days(self, entity: Entity) -> DataFrame:
        partition_values = [(day,) for day in self._stored(entity).partitions()]
        schema = StructType().add("export_date", StringType())
        return create_literal_df(self.warehouse.spark, schema, partition_values)

    def _stored(self, entity: Entity) -> StoredTable:
        table = self.warehouse.staging(entity)
        if not table.exists():
            raise FileNotFoundError(f"{table.path} has never been loaded.")
        return table


class LakeStaging(Staging):
    """Staging tables equivalent to a full load of the lake, computed without being persisted."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake

    def rows(self, entity: Entity) -> DataFrame:
        return self.lake.landed(entity)

    def table(self, entity: Entity) -> DataFrame:
        return stage(self.rows(entity), entity)

    def days(self, entity: Entity) -> DataFrame:
        return self.rows(entity).select("export_date").distinct()


def open_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Open the staging tables in `data_dir`, which is either a warehouse or a crawl folder.

    `table` returns the same data for both. For a crawl folder, `rows` and `latest` also read rows
    that a load would drop, such as a recrawled comment with updated like counts.
    """
    if exists(spark, f"{data_dir}/{STAGING}"):
        return StoredStaging(Warehouse(spark, data_dir))
    return LakeStaging(open_lake(spark, data_dir))
