"""Reader for the input directory of named Parquet tables delivered by the crawler."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from viewledger.entities import Entity
from viewledger.sources.files import exists, create_empty_df
from viewledger.sources.marks import (
    INITIAL_WATERMARK,
    WATERMARK_NAMES,
    WATERMARK_SCHEMA,
    filter_after_watermark,
    get_watermarks,
)

PAGES_TABLE = "api_pages"
PAGE_SCHEMA = (
    StructType()
    .add("page_id", LongType())
    .add("endpoint", StringType())
    .add("request_key", StringType())
    .add("page_token", StringType())
    .add("fetched_at", TimestampType())
    .add("body", StringType())
)
LISTING_SCHEMA = (
    StructType()
    .add("file_key", StringType())
    .add("bucket_name", StringType())
    .add("last_modified", TimestampType())
    .add("size_bytes", LongType())
)


def landed_schema(entity: Entity) -> StructType:
    """Return an entity's payload schema plus its arrival number, crawl date and landing time."""
    return StructType(
        [
            StructField("arrival_no", LongType()),
            *entity.payload_types,
            StructField("export_date", StringType()),
            StructField("landed_at", TimestampType()),
        ]
    )


class CrawlFolder:
    """Reads `<folder>/<name>.parquet`, either a file or a directory, with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def has(self, table_name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return exists(self.spark, self.path(table_name))

    def pages(self) -> DataFrame:
        """Read the raw API responses that have not been flattened yet."""
        return self._read(PAGES_TABLE, PAGE_SCHEMA)

    def landed(self, entity: Entity, after: datetime | None = None) -> DataFrame:
        """Read the flattened rows of earlier crawls, including duplicates and recrawls."""
        return filter_after_watermark(
            self._read(entity.name, landed_schema(entity)), after
        )

    def mark_name(self, entity: Entity) -> str:
        """Return the name of the landing-time watermark, as used in the checkpoints table."""
        return entity.staging_name

    def listing(self) -> DataFrame:
        """Read the object store listing, one row per object."""
        return self._read("lake_files", LISTING_SCHEMA)

    def checkpoints(self) -> DataFrame:
        """Read the checkpoints of previous loads. Empty before the first load."""
        if not self.has("load_checkpoints"):
            return create_empty_df(self.spark, WATERMARK_SCHEMA)
        return self._read("load_checkpoints", WATERMARK_SCHEMA)

    def marks(self, names: Sequence[str] = WATERMARK_NAMES) -> dict[str, datetime]:
        """Return the named watermarks from the checkpoints table, omitting any that are unset."""
        return get_watermarks(self.checkpoints(), names)

    def file_mark(self, entity: Entity) -> datetime:
        """Return the file watermark: the landing time up to which an entity has been loaded."""
        return self.marks([entity.name]).get(entity.name, INITIAL_WATERMARK)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
