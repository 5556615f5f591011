"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from viewledger.sources.files import delete

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_root(spark)}/viewledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it also gives
    downstream steps column pruning and accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the folders that `materialize` created for these DataFrames, ignoring any others.

    Any results derived from them must already have been written.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            delete(df.sparkSession, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage. Cheaper than `materialize`, but without size statistics."""
    sc = rows.sparkSession.sparkContext
    root = _get_checkpoint_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()
