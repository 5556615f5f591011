"""Helpers for accessing Hadoop-compatible file systems and creating in-memory DataFrames."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class DataFile(NamedTuple):
    """A Parquet file, with its size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop FileSystem and Path for a URI. PySpark has no API for listing files."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(hadoop_path) or ())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def list_data_files(spark: SparkSession, folders: Iterable[str]) -> list[DataFile]:
    """List the Parquet files in the given directories, non-recursively."""
    return [
        DataFile(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for folder in folders
        for status in _glob_statuses(spark, f"{folder}/*.parquet")
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return bool(_glob_statuses(spark, path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory, even an empty one."""
    return any(status.isDirectory() for status in _glob_statuses(spark, path))


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by the current run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    columns = [
        f"cast(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).where("false")


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of control rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_folders(
    spark: SparkSession, root: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given paths of a partitioned table without listing its other partitions."""
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .select(schema.names)
    )
