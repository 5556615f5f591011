"""Warehouse layout: the location of each stored table in a deployment's output folder."""

import logging
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from viewledger.entities import (
    CHANNEL_COUNTERS,
    ENTITIES,
    ENTITY_BY_NAME,
    VIDEO_COUNTERS,
    Entity,
    LoadMode,
)
from viewledger.sources.crawl import CrawlFolder, landed_schema
from viewledger.sources.files import qualify_path, exists, glob
from viewledger.sources.lake import LakeTable
from viewledger.sources.marks import (
    INITIAL_WATERMARK,
    WatermarkTable,
    filter_after_watermark,
)
from viewledger.sources.scratch import new_scratch_path
from viewledger.sources.tables import BucketedTable, StoredTable

logger = logging.getLogger(__name__)

LAKE, STAGING, MODELS = "lake", "staging", "dw"

# Metadata stored with every staged row: its position in the load order and, for rows from a lake
# in the legacy layout, its source file and position there.
METADATA_COLUMN_TYPES = {
    "arrival": "struct<from_page: boolean, export_date: string, arrival_no: long, item_no: long,"
    " reply_no: int>",
    "source_file": "struct<file_key: string, bucket_name: string, row_no: long, write_no: long,"
    " last_modified: timestamp>",
}

# Models partitioned by date, so that date filters benefit from partition pruning.
DAILY_MODELS = {
    "fact_channel_overview": ("channel_id", CHANNEL_COUNTERS),
    "fact_video_detail": ("video_id", VIDEO_COUNTERS),
}


class Warehouse:
    """Provides access by name to the tables under a root folder.

    If `root` is omitted, a new folder in shared scratch storage is used, which suits trial runs.
    Models are exposed to SQL clients in a catalog database named after the root folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.namespace = re.sub(
            r"\W", "_", self.root.rpartition("/")[2], flags=re.ASCII
        )
        self.marks = WatermarkTable(spark, f"{self.root}/control/marks")
        # Latest landing time for each crawl date.
        self.landings = WatermarkTable(spark, f"{self.root}/control/landings")
        # Per-table landing time up to which earlier crawls have been backfilled into the lake.
        self.backfills = WatermarkTable(spark, f"{self.root}/control/backfills")

    def lake(self, entity: Entity) -> LakeTable:
        """Return an entity's lake table.

        Rows with `from_page` set use the page ID as `arrival_no`, and their position in the page
        as `item_no` and `reply_no`. Rows from earlier crawls keep their original `arrival_no`.
        """
        schema = (
            landed_schema(entity)
            .add("item_no", IntegerType())
            .add("reply_no", IntegerType())
        )
        schema.add("from_page", BooleanType())
        return LakeTable(self.spark, f"{self.root}/{LAKE}/{entity.name}", schema)

    def landed(self, entity: Entity, after: datetime | None = None) -> DataFrame:
        """Read an entity's lake table, optionally only the rows that landed `after` a timestamp.

        With `after`, only date partitions with later `landings` are listed, so daily loads do not
        slow down as the lake grows.
        """
        days = None if after is None else self.landings.names_after(after)
        return filter_after_watermark(self.lake(entity).read(days), after)

    def mark_name(self, entity: Entity) -> str:
        """Return the name of the entity's landing-time watermark for this warehouse's lake."""
        return f"{entity.staging_name}_lake"

    def awaiting_backfill(self) -> list[str]:
        """Return the tables with staged rows from earlier crawls that are not yet in the lake."""
        names = list(ENTITY_BY_NAME)
        staged = self.marks.current(names)
        backfilled = self.backfills.current(names)
        return sorted(
            name
            for name in staged
            if staged[name] > backfilled.get(name, INITIAL_WATERMARK)
        )

    def checkpoints(self) -> DataFrame:
        """Return the load watermarks. The result is empty before the first load."""
        return self.marks.table.read()

    def staging(self, entity: Entity) -> StoredTable:
        """Return an entity's staging table: string values, `row_hash` and `METADATA_COLUMN_TYPES`.

        Snapshots are partitioned by date, so a load rewrites only the affected partitions. History
        tables have validity dates instead of `export_date`, and infer their schema on write.
        """
        if entity.mode is LoadMode.HISTORY:
            return self.bucketed(STAGING, entity.staging_name, entity.key)
        string_fields = [
            StructField(name, StringType())
            for name in (*entity.staged_columns, "row_hash")
        ]
        metadata_schema = StructType.fromDDL(
            ", ".join(map(" ".join, METADATA_COLUMN_TYPES.items()))
        )
        partition_by = "export_date" if entity.mode is LoadMode.SNAPSHOT else None
        return self.table(
            STAGING,
            entity.staging_name,
            StructType([*string_fields, *metadata_schema]),
            partition_by,
        )

    def staged(self, entity: Entity) -> DataFrame:
        """Read an entity's staging table without its metadata columns."""
        return self.staging(entity).read().drop(*METADATA_COLUMN_TYPES)

    def model(self, name: str) -> StoredTable:
        """Return a dimension, fact or result table."""
        if name not in DAILY_MODELS:
            return self.table(MODELS, name)
        key, counters = DAILY_MODELS[name]
        columns = [
            f"{key} string",
            "d_date date",
            *(f"{counter} long" for counter in counters),
        ]
        return self.table(
            MODELS, name, StructType.fromDDL(", ".join(columns)), "d_date"
        )

    def quarantine(self, name: str, schema: StructType) -> StoredTable:
        """Return a quarantine table for rejected input."""
        return self.table("quarantine", name, schema)

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> StoredTable:
        """Return the table at `<root>/<layer>/<name>`."""
        return StoredTable(
            self.spark, f"{self.root}/{layer}/{name}", schema, partition_by
        )

    def bucketed(
        self,
        layer: str,
        name: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ) -> BucketedTable:
        """Return the table at `<root>/<layer>/<name>`, hash-partitioned by `key`."""
        return BucketedTable(self.spark, f"{self.root}/{layer}/{name}", key, schema)

    def find(self, layer: str, name: str) -> StoredTable | LakeTable:
        """Open an existing table with the schema and partitioning of its files."""
        if layer == LAKE:
            return self.lake(ENTITY_BY_NAME[name])
        return self._as_stored(f"{self.root}/{layer}/{name}")

    def _as_stored(self, path: str) -> StoredTable:
        partitions = glob(self.spark, f"{path}/write=*/*=*")
        partition_column = (
            partitions[0].rpartition("/")[2].partition("=")[0] if partitions else None
        )
        return StoredTable(self.spark, path, partition_by=partition_column)

    def superseded_folders(self) -> list[str]:
        """Return the folders and lake files superseded by later writes, which may be expired."""
        writes = glob(self.spark, f"{self.root}/*/*/write=*")
        superseded = [
            file for entity in ENTITIES for file in self.lake(entity).superseded_files()
        ]
        for table_path in sorted(
            {write_path.rpartition("/")[0] for write_path in writes}
        ):
            superseded += self._as_stored(table_path).superseded_folders()
        return superseded

    def create_namespace(self) -> None:
        """Create the catalog database if it does not exist. It contains only views."""
        # The catalog would resolve a relative path against its own folder.
        location = f"{qualify_path(self.spark, self.root)}/catalog".replace("'", r"\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{location}'"
        )

    def replace_model(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a model and read it back, updating its view if the namespace exists."""
        table = self.model(name)
        table.replace(df)
        if self.spark.catalog.databaseExists(f"`{self.namespace}`"):
            view = f"`{self.namespace}`.`{name}`"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {_build_select_all_sql(table)}"
            )
        return table.read()


def _build_select_all_sql(table: StoredTable) -> str:
    """Build a query that selects all rows of a table that has just been overwritten."""
    column_types = {
        f"`{field.name}`": field.dataType.simpleString() for field in table.schema
    }
    if not (folders := table.folders()):
        null_columns = (
            f"cast(NULL AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    write_path = folders[0].rpartition("/")[0] if table.partition_by else folders[0]
    columns = (
        f"cast({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return f"SELECT {', '.join(columns)} FROM parquet.`{write_path}`"


def open_lake(spark: SparkSession, folder: str) -> Warehouse | CrawlFolder:
    """Open a warehouse or crawl folder as a source of flattened rows and checkpoints."""
    if exists(spark, f"{folder}/{LAKE}"):
        warehouse = Warehouse(spark, folder)
        if pending_tables := warehouse.awaiting_backfill():
            logger.warning(
                "The lake lacks earlier crawls of %s; run backfill_lake.",
                pending_tables,
            )
        return warehouse
    return CrawlFolder(spark, folder)
