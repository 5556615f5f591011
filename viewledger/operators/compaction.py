"""Small-file compaction: rewrite fragmented partitions without changing their data."""

import math

from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from viewledger.sources.files import create_literal_df
from viewledger.sources.lake import LakeTable
from viewledger.sources.tables import StoredTable

TARGET_MEGABYTES = 128


def compact(
    table: StoredTable | LakeTable, target_bytes: int = TARGET_MEGABYTES << 20
) -> list[str]:
    """Compact partitions into files of about `target_bytes` and return the rewritten partition names.

    Partitions already at or below their target file count are skipped. The rest are replaced in
    one atomic write, so readers see either the old files or the new ones, even if the job is
    interrupted. Rows keep their ingestion times, so incremental loads do not treat them as new.
    """
    files = table.loose_files()
    target_counts = {
        name: math.ceil(sum(f.size for f in files[name]) / target_bytes)
        for name in files
    }
    to_compact = {
        name: count for name, count in target_counts.items() if len(files[name]) > count
    }
    if not to_compact:
        return []

    df = table.read(list(to_compact))
    partition = (
        col(table.partition_by).cast("string") if table.partition_by else lit("")
    )
    # One row per partition, like the file listing it is built from.
    plan = create_literal_df(
        table.spark, StructType.fromDDL("_name string, _files long"), to_compact.items()
    )
    repartitioned = (
        df.withColumn("_name", partition)
        .join(broadcast(plan), "_name")
        .repartition(
            sum(to_compact.values()), "_name", pmod(xxhash64(*df.columns), "_files")
        )
    )
    table.store_compacted(repartitioned)
    return sorted(to_compact)
