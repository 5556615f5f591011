"""Readers for the legacy lake layout, `<table>/year=YYYY/month=MM/<table>YYYYMMDD.parquet`.

A legacy lake is either a directory of files or an object store write log. In both, a file's
landing time is its modification time, so a file overwritten in place is ingested again.
"""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    unix_micros,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from viewledger.entities import (
    ALL_VIDEOS,
    ENTITY_BY_NAME,
    VIDEO_DETAILS,
    VIDEO_REPLIES,
    Entity,
)
from viewledger.functions.paths import extract_file_date_key, folder_month, folder_year
from viewledger.operators.ranking import keep_last
from viewledger.sources.crawl import LISTING_SCHEMA
from viewledger.sources.files import glob
from viewledger.sources.marks import INITIAL_WATERMARK

# Maps each table in the write log to the column that holds its rows.
LOG_ROW_COLUMNS = {
    ALL_VIDEOS: "upload_rows",
    VIDEO_DETAILS: "detail_rows",
    VIDEO_REPLIES: "reply_rows",
}

_OBJECT_COLUMNS = ["bucket_name", "file_key", "last_modified"]


def read_legacy_lake(
    spark: SparkSession,
    table_dir: str,
    schema: StructType,
    modified_after: datetime | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read one table's Parquet files, adding `export_date`, `folder_year` and `folder_month`.

    `export_date` comes only from the file name and is null if the name has no date. Other files
    and similarly named directories are ignored, and a missing or empty directory yields no rows.
    With `modified_after`, files modified at or before that time are not opened.
    """
    reader = (
        _parquet_reader(spark)
        .schema(schema)
        .option("ignoreCorruptFiles", skip_unreadable)
    )
    df = reader.parquet(*glob(spark, table_dir))
    if modified_after is not None:
        df = df.filter(col("_metadata.file_modification_time") > lit(modified_after))
    path = _extract_daily_path(col("_metadata.file_path"))
    return df.withColumns(
        {
            "export_date": extract_file_date_key(path),
            "folder_year": folder_year(path),
            "folder_month": folder_month(path),
        }
    )


def build_write_log_schema(*entities: Entity) -> StructType:
    """Build the write log schema, with an array column of rows for each given entity."""
    schema = StructType([LISTING_SCHEMA[name] for name in _OBJECT_COLUMNS]).add(
        "write_no", LongType()
    )
    for entity in entities:
        schema.add(LOG_ROW_COLUMNS[entity], ArrayType(StructType(entity.payload_types)))
    return schema


def _parquet_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")


def _extract_daily_path(path: Column) -> Column:
    """Strip any part-file name, since a large daily export may be a `.parquet` directory."""
    return regexp_replace(path, r"(?<=\.parquet)/[^/]*\z", "")


class LegacySource(ABC):
    """Base class for sources that load from a legacy lake."""

    def landed(self, entity: Entity, after: datetime | None = None) -> DataFrame:
        """Read an entity's files, even undated ones. Rows apply by file key, then row number."""
        sort_key = struct(
            "file_key", "bucket_name", "row_no", "write_no", "last_modified"
        )
        return self._rows(entity, after or INITIAL_WATERMARK).select(
            unix_micros("last_modified").alias("arrival_no"),
            col("row_no").alias("item_no"),
            *entity.staged_columns,
            col("last_modified").alias("landed_at"),
            sort_key.alias("source_file"),
        )

    def mark_name(self, entity: Entity) -> str:
        """Return the name of the watermark that tracks file modification times."""
        return f"{entity.staging_name}_old_lake"

    @abstractmethod
    def files(self, entity: Entity, after: datetime) -> DataFrame:
        """List the files modified after the given time, with `export_date` and `is_readable`."""

    @abstractmethod
    def _rows(self, entity: Entity, after: datetime) -> DataFrame:
        """Read the files modified after the given time, adding file metadata and `row_no`."""


class LegacyLake(LegacySource):
    """A legacy lake stored in a directory. A file that yields no rows counts as unreadable."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def files(self, entity: Entity, after: datetime) -> DataFrame:
        table_dirs = glob(self.spark, f"{self.root}/{entity.name}")
        listing = _parquet_reader(self.spark).format("binaryFile").load(table_dirs)
        new_files = listing.select(*self._file_columns()).filter(
            col("last_modified") > lit(after)
        )
        readable = self._rows(entity, after).select(
            "file_key", lit(True).alias("is_readable")
        )
        files = new_files.join(readable.distinct(), "file_key", "left").fillna(
            {"is_readable": False}
        )
        day = extract_file_date_key(_extract_daily_path(col("file_key"))).alias(
            "export_date"
        )
        return files.select(*_OBJECT_COLUMNS, day, "is_readable")

    def _rows(self, entity: Entity, after: datetime) -> DataFrame:
        table_dir = f"{self.root}/{entity.name}"
        schema = StructType(entity.payload_types)
        return read_legacy_lake(
            self.spark, table_dir, schema, after, skip_unreadable=True
        ).select(
            *self._file_columns(),
            lit(None).cast("long").alias("write_no"),
            col("_metadata.row_index").alias("row_no"),
            *entity.staged_columns,
        )

    def _file_columns(self) -> list[Column]:
        return [
            lit(self.root).alias("bucket_name"),
            col("_metadata.file_path").alias("file_key"),
            col("_metadata.file_modification_time").alias("last_modified"),
        ]


class WriteLog(LegacySource):
    """A legacy lake read from an object store write log, optionally as of a point in time.

    The latest write per bucket and key defines the file. An unreadable file has a null row array.
    """

    def __init__(
        self, spark: SparkSession, path: str, as_of: datetime | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.as_of = as_of

    def files(self, entity: Entity, after: datetime) -> DataFrame:
        writes = self._writes(entity, after).withColumn(
            "is_readable", isnotnull("rows")
        )
        return self._last_of(writes).select(
            *_OBJECT_COLUMNS, "export_date", "is_readable"
        )

    def _rows(self, entity: Entity, after: datetime) -> DataFrame:
        files = self._last_of(self._writes(entity, after))
        exploded = files.select("*", posexplode("rows").alias("row_no", "row"))
        return exploded.select(
            *_OBJECT_COLUMNS, "write_no", "row_no", "row.*", "export_date"
        )

    def _writes(self, entity: Entity, after: datetime) -> DataFrame:
        if (log_entity := ENTITY_BY_NAME[entity.name]) not in LOG_ROW_COLUMNS:
            raise ValueError(
                f"A log of writes does not hold the files of {entity.name}."
            )
        schema = build_write_log_schema(log_entity)
        key = col("file_key")
        modified = col("last_modified")
        writes = (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(modified > lit(after))
        )
        if self.as_of is not None:
            writes = writes.filter(modified <= lit(self.as_of))
        entity_writes = writes.filter(
            key.startswith(f"{entity.name}/") & key.endswith(".parquet")
        )
        return entity_writes.withColumnRenamed(LOG_ROW_COLUMNS[log_entity], "rows")

    @staticmethod
    def _last_of(writes: DataFrame) -> DataFrame:
        files = keep_last(
            writes, ["bucket_name", "file_key"], ["last_modified", "write_no"]
        )
        return files.withColumn("export_date", extract_file_date_key("file_key"))
