"""Parquet tables that can be rewritten while they are being read.

Spark cannot overwrite a folder with a query that reads it, and an interrupted overwrite loses
both the old and the new rows. Every write therefore goes to its own folder:

    <table>/write=00000001-<id>-replace/
    <table>/write=00000002-<id>-append/
    <table>/write=00000003-<id>-patch/export_date=20250105/

A write is committed once Spark adds `_SUCCESS`. The folder name may include a label before the
write mode, which records the last applied batch and commits atomically with that batch's rows.
"""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from viewledger.sources.files import (
    DataFile,
    list_data_files,
    delete,
    glob,
    read_folders,
)

_REPLACE = "replace"
_APPEND = "append"
_PATCH = "patch"
_COMPACT = "compact"


class StoredTable:
    """A Parquet table with atomic writes.

    A DataFrame from `read()` is a stable snapshot, since writes never delete data. Appends may
    run concurrently; any other write must be the only one in progress on the table.

    If `schema` is omitted, it is inferred from the written DataFrame or from existing files. A
    partition column inferred from files is a string, because folder names carry no types.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._writes())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. An unwritten table is empty."""
        if self.schema is None:
            self.schema = self._schema_of_files()
        return read_folders(
            self.spark, self.path, self.folders(partitions), self.schema
        )

    def replace(
        self, df: DataFrame, rows_per_file: int | None = None, label: str = ""
    ) -> None:
        """Overwrite the table with `df`, optionally limiting files to `rows_per_file` rows."""
        self._write(df, _REPLACE, label, rows_per_file)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` without modifying existing rows."""
        self._write(df, _APPEND, label)

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite only the partitions present in `df`."""
        self._write(df, _PATCH)

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def label(self) -> str:
        """Return the most recent alphanumeric write label, or an empty string if there is none."""
        writes = self._writes()
        return get_write_label(writes[-1]) if writes else ""

    def partitions_of(self, keys_df: DataFrame) -> list[str] | None:
        """Return the partitions that may contain these keys, or `None` if pruning is impossible."""
        return None

    def loose_files(self) -> dict[str, list[DataFile]]:
        """List all data files of each partition written to since its last compaction."""
        return {
            partition: list_data_files(self.spark, folders)
            for partition, folders in self._folders_by_partition().items()
            if not _get_write_name(folders[-1]).endswith(_COMPACT)
        }

    def store_compacted(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the partitions present in `df` with the same rows in fewer files."""
        self._write(df, _COMPACT, label)

    def release_own_writes(self) -> None:
        """Delete superseded data written by this instance.

        Writes from earlier runs may still have readers, and are left to the retention policy.
        """
        active_folders = set(self.folders())
        for write_path, partition_folders in list(self._folders_by_write().items())[
            :-1
        ]:
            if _get_write_name(write_path) in self._own_writes:
                superseded = set(partition_folders.values()) - active_folders
                # A full overwrite also supersedes earlier partitions, so keep its commit marker.
                can_delete_write = len(superseded) == len(
                    partition_folders
                ) and not write_path.endswith(_REPLACE)
                for folder in [write_path] if can_delete_write else superseded:
                    delete(self.spark, folder)

    def partitions(self) -> list[str]:
        """Return the sorted partition values without opening any files."""
        return sorted(self._folders_by_partition())

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folders that hold the current rows."""
        active_folders = self._folders_by_partition()
        selected = active_folders if partitions is None else partitions
        return sorted(
            folder
            for partition in selected
            for folder in active_folders.get(partition, [])
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by later writes, which a retention policy may expire."""
        all_folders = {
            path
            for folders in self._folders_by_write().values()
            for path in folders.values()
        }
        return sorted(all_folders.difference(self.folders()))

    def _schema_of_files(self) -> StructType:
        if not (folders := self.folders()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        schema = self.spark.read.parquet(folders[-1]).schema
        return schema.add(self.partition_by, "string") if self.partition_by else schema

    def _writes(self) -> list[str]:
        """Return the paths of committed writes, oldest first."""
        success_markers = glob(self.spark, f"{self.path}/write=*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in success_markers]

    def _folders_by_write(self) -> dict[str, dict[str, str]]:
        """Map each committed write to its folders by partition, keyed by "" if unpartitioned."""
        if not self.partition_by:
            return {write_path: {"": write_path} for write_path in self._writes()}
        folders_by_write = {write_path: {} for write_path in self._writes()}
        for folder in glob(self.spark, f"{self.path}/write=*/{self.partition_by}=*"):
            write_path, _, name = folder.rpartition("/")
            if write_path in folders_by_write:
                folders_by_write[write_path][name.partition("=")[2]] = folder
        return folders_by_write

    def _folders_by_partition(self) -> dict[str, list[str]]:
        """Return each partition's active folders after applying all writes in order."""
        active_folders: dict[str, list[str]] = {}
        for write_path, partition_folders in self._folders_by_write().items():
            if write_path.endswith(_REPLACE):
                active_folders.clear()
            for partition, folder in partition_folders.items():
                retained = (
                    active_folders.get(partition, [])
                    if write_path.endswith(_APPEND)
                    else []
                )
                active_folders[partition] = [*retained, folder]
        return active_folders

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str = "",
        rows_per_file: int | None = None,
    ) -> None:
        writes = self._writes()
        write_no = (
            int(_get_write_name(writes[-1]).partition("-")[0]) + 1 if writes else 1
        )
        label = label or (get_write_label(writes[-1]) if writes else "")
        name = "-".join(
            filter(None, [f"{write_no:08d}", uuid.uuid4().hex[:8], label, mode])
        )
        self._own_writes.add(name)
        self.schema = self.schema or df.schema
        writer = self._laid_out(df).write.option("compression", "snappy")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        if rows_per_file:
            writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{self.path}/write={name}", partitionBy=self.partition_by)


class BucketedTable(StoredTable):
    """A table hash-partitioned by key, so that accessing a few keys touches few files.

    The number of buckets must stay the same for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        num_buckets: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, partition_by="bucket")
        self._bucket: Column = pmod(xxhash64(*key), lit(num_buckets)).alias("bucket")

    def partitions_of(self, keys_df: DataFrame) -> list[str]:
        return [
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        ]

    def _schema_of_files(self) -> StructType:
        return StructType(super()._schema_of_files().fields[:-1])

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._bucket).hint("rebalance", "bucket")


def get_write_label(folder: str) -> str:
    """Return the label of the write that a folder belongs to."""
    return "".join(_get_write_name(folder).split("-")[2:-1])


def _get_write_name(folder: str) -> str:
    return folder.rpartition("/write=")[2].partition("/")[0]
