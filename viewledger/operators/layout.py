"""Decide whether a partitioned write needs a shuffle to avoid small files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    size,
    spark_partition_id,
    zeroifnull,
)

FILES_PER_PARTITION = 32
ROWS_PER_FILE = 50_000


class PartitionStats(NamedTuple):
    """Statistics for a write without a shuffle, counting one file per task and table partition."""

    file_count: int
    partition_count: int
    row_count: int


def can_write_in_place(
    rows: DataFrame, partition_by: str, stats: PartitionStats | None = None
) -> bool:
    """Return whether `rows` can be written without a shuffle.

    Without a shuffle, each task writes one file per table partition it has rows for. This is
    acceptable if, on average, there are few files per partition or the files are large. The check
    scans the partition column unless precomputed `stats` are passed.
    """
    file_count, partition_count, row_count = stats or _compute_partition_stats(
        rows, partition_by
    )
    return (
        file_count <= partition_count * FILES_PER_PARTITION
        or row_count >= file_count * ROWS_PER_FILE
    )


def _compute_partition_stats(rows: DataFrame, partition_by: str) -> PartitionStats:
    rows_per_file = rows.groupBy(spark_partition_id(), partition_by).count()
    partition_count = size(collect_set(partition_by))
    return PartitionStats(
        *rows_per_file.agg(
            count("*"), partition_count, zeroifnull(F.sum("count"))
        ).first()
    )
