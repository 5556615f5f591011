"""Run a streaming job over the unprocessed files in a crawl folder."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from viewledger.entities import Entity
from viewledger.sources.crawl import (
    PAGE_SCHEMA,
    PAGES_TABLE,
    CrawlFolder,
    landed_schema,
)
from viewledger.sources.files import is_folder
from viewledger.sources.tables import StoredTable
from viewledger.sources.warehouse import Warehouse

# Split a backlog into about this many batches to limit the work lost on failure.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 20_000


class StreamRun:
    """A single run of a named stream, checkpointed in the warehouse under that name."""

    def __init__(self, crawl: CrawlFolder, warehouse: Warehouse, name: str) -> None:
        self.spark = warehouse.spark
        self.crawl = crawl
        self.folder = f"{warehouse.root}/streams/{name}"

    def pages(self) -> DataFrame:
        """Read the crawl folder's raw responses as a stream."""
        return self._read(PAGES_TABLE, PAGE_SCHEMA)

    def landed(self, entity: Entity) -> DataFrame:
        """Read an entity's flattened rows as a stream."""
        return self._read(entity.name, landed_schema(entity))

    def drain(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its ID to `process_batch` until available input is consumed.

        The next run resumes after the last committed batch. It may replay one batch with the
        same ID, so `process_batch` must be idempotent.
        """
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = self.crawl.path(name)
        if not is_folder(self.spark, path):
            path = self._split(path, schema)
        file_count = len(self.spark.read.schema(schema).parquet(path).inputFiles())
        files_per_batch = min(
            max(math.ceil(file_count / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            # By default, a file is ignored if it is a week older than the newest one seen.
            .option("maxFileAge", "36500d")
            .parquet(path)
        )

    def _split(self, file_path: str, schema: StructType) -> str:
        """Split a single-file table into multiple files and return their folder.

        Streaming progress is tracked per file, so a single file would have to succeed in one batch.
        Later runs reuse the split files.
        """
        split_table = StoredTable(self.spark, f"{self.folder}/inbox", schema)
        if not split_table.exists():
            df = self.spark.read.schema(schema).parquet(file_path)
            split_table.replace(
                df, rows_per_file=math.ceil(df.count() / BACKLOG_BATCHES)
            )
        (folder,) = split_table.folders()
        return folder
