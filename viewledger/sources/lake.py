"""Data lake tables: Snappy Parquet partitioned as `<table>/year=YYYY/month=MM/day=DD`."""

import secrets
from collections.abc import Collection
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat
from pyspark.sql.types import StringType, StructField, StructType

from viewledger.entities import Entity
from viewledger.functions.dates import date_key_parts
from viewledger.sources.files import (
    DataFile,
    list_data_files,
    exists,
    glob,
    read_folders,
)
from viewledger.sources.tables import StoredTable, get_write_label

DAY_PARTITION_COLUMNS = ("year", "month", "day")


class Lake(Protocol):
    """A source of flattened rows to load: a crawl folder, a warehouse or a legacy lake."""

    def landed(self, entity: Entity, after: datetime | None = None) -> DataFrame:
        """Read an entity's rows, optionally only those that landed strictly `after` a time.

        Rows include the payload, `export_date`, `landed_at` and the `arrival_order` columns.
        """

    def mark_name(self, entity: Entity) -> str:
        """Return the name of this source's file watermark. Each source has its own clock."""


def arrival_order(df: DataFrame) -> list[str]:
    """Return the columns that order lake rows by arrival and uniquely identify them.

    Rows from earlier crawls sort before rows from pages. Rows from one page share an `arrival_no`.
    """
    names = ("from_page", "arrival_no", "item_no", "reply_no")
    return [name for name in names if name in df.columns]


def collect_distinct_days(df: DataFrame, column: str = "export_date") -> list[str]:
    """Collect the sorted distinct days. Result size is bounded by the date range, not row count."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


class LakeTable:
    """A lake table partitioned by day. `export_date` is stored in partition paths, not in files.

    Compacted partitions are stored alongside it in `<table>.compacted`. Each supersedes that day's
    raw files up to the modification time in its label, so readers skip those files.
    """

    partition_by = "export_date"

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._compacted = StoredTable(
            spark, f"{path}.compacted", schema, self.partition_by
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given days. A missing directory yields no rows."""
        if not self._compacted.exists():
            paths = (
                [self.path] if days is None else [self._folder_of(day) for day in days]
            )
            return self._read_plain(
                [path for path in paths if exists(self.spark, path)]
            )
        uncompacted = self._plain_files(days, compacted=False).values()
        uncompacted_df = self._read_plain(
            [file.path for files in uncompacted for file in files]
        )
        return uncompacted_df.unionByName(self._compacted.read(days))

    def loose_files(self) -> dict[str, list[DataFile]]:
        """Return all active files for each day that has new data since its last compaction."""
        return {
            day: files + list_data_files(self.spark, self._compacted.folders([day]))
            for day, files in self._plain_files(None, compacted=False).items()
            if files
        }

    def store_compacted(self, df: DataFrame) -> None:
        """Write `df` as compacted data, atomically superseding its partitions' current files."""
        files = list_data_files(self.spark, map(self._folder_of, self._days()))
        self._compacted.store_compacted(
            df, label=str(max(file.modified for file in files))
        )

    def superseded_files(self) -> list[str]:
        """List the files superseded by compaction, which a retention policy may expire."""
        superseded = self._plain_files(None, compacted=True).values()
        return sorted(file.path for files in superseded for file in files)

    def append(self, df: DataFrame) -> None:
        """Append `df` to its day partitions, keeping their existing files."""
        # A write stages task output in `_temporary/<attempt>` and commits everything it finds
        # there. With the default attempt ID of 0, that would include files from a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").save(self.path)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in `df`.

        Spark swaps the partitions only after all tasks have finished, so `df` may read from them.
        """
        if self._compacted.exists():
            raise ValueError(
                f"{self.path} has been compacted, and can only be appended to."
            )
        writer = self._writer(df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.path)

    def _read_plain(self, paths: list[str]) -> DataFrame:
        data_fields = [field for field in self.schema if field.name != "export_date"]
        partition_fields = [
            StructField(name, StringType()) for name in DAY_PARTITION_COLUMNS
        ]
        df = read_folders(
            self.spark, self.path, paths, StructType(data_fields + partition_fields)
        )
        return df.withColumn("export_date", concat(*DAY_PARTITION_COLUMNS)).select(
            self.schema.names
        )

    def _plain_files(
        self, days: Collection[str] | None, compacted: bool
    ) -> dict[str, list[DataFile]]:
        """List raw files by day: those already compacted if `compacted`, otherwise the rest."""
        cutoffs = {
            path.rpartition("=")[2]: int(get_write_label(path))
            for path in self._compacted.folders()
        }
        return {
            day: [
                file
                for file in list_data_files(self.spark, [self._folder_of(day)])
                if (file.modified <= cutoffs.get(day, -1)) == compacted
            ]
            for day in (self._days() if days is None else days)
        }

    def _days(self) -> list[str]:
        paths = glob(self.spark, f"{self.path}/year=*/month=*/day=*")
        partition_specs = (
            path.split("/")[-len(DAY_PARTITION_COLUMNS) :] for path in paths
        )
        return [
            "".join(part.partition("=")[2] for part in spec) for spec in partition_specs
        ]

    def _folder_of(self, day: str) -> str:
        return f"{self.path}/year={day[:4]}/month={day[4:6]}/day={day[6:]}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        with_date_parts = df.select(self.schema.names).withColumns(
            date_key_parts("export_date")
        )
        writer = with_date_parts.drop("export_date").write.format("parquet")
        return writer.option("compression", "snappy").partitionBy(
            *DAY_PARTITION_COLUMNS
        )
