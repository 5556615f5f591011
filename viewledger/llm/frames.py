"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from viewledger.operators.ranking import top_n
from viewledger.sources.scratch import materialize

DOCUMENT = ["doc", "tie"]
"""The names of the columns returned by `document_key`."""

# Cast keys to the nullable types they have when read back from Parquet. A cast inside the join
# would hide the existing partitioning by key and shuffle all the text a second time.
DOCUMENT_KEY = "struct<doc: long, tie: int>"
_ROW_KEY = "struct<doc_id: long, content: long>"

_LAST_ID = 2**63 - 1
_LANES = 4096
_COPIES_PER_ARRAY = 1 << 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    The result survives executor loss. Per-key aggregates are also materialized before being joined
    back to their rows: adaptive query execution only splits the skewed side of a join if the
    other side is a plain shuffle, not an aggregation.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint that `rows` is the build side of a shuffle hash join, to avoid sorting the other side.

    Use on a side with few rows per key. Such keys are evenly distributed, so a task's hash table
    is no larger than its shuffle partition.
    """
    return rows.hint("shuffle_hash")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_key() -> list[Column]:
    """Return the non-null `doc` and `tie` columns that identify and order documents.

    Rows with a null ID sort last. Rows with the same ID and text count as one document. Different
    texts with the same ID, or a null ID, are ordered by their hash.
    """
    fallback_id = _LAST_ID - shiftrightunsigned(xxhash64("text"), 32)
    doc_id = coalesce(col("doc_id").cast("long"), fallback_id)
    return [doc_id.alias("doc"), F.hash("text").alias("tie")]


def join_by_document_key(
    docs: DataFrame, results_df: DataFrame, name: str
) -> DataFrame:
    """Left join `results_df` on the document key, adding its only non-key column as `name`."""
    join_key = unique_column_name(docs, f"{name}_key")
    (value_col,) = set(results_df.columns) - set(DOCUMENT)
    lookup_df = hint_shuffle_hash(
        results_df.select(struct(*DOCUMENT).alias(join_key), col(value_col).alias(name))
    )
    return (
        docs.withColumn(join_key, struct(*document_key()))
        .join(lookup_df, join_key, "left")
        .drop(join_key)
    )


def row_key() -> Column:
    """Return a struct of `doc_id` and a hash of all columns, so identical rows share a key."""
    return struct("doc_id", xxhash64(to_json(struct("*")))).cast(_ROW_KEY)


def first_row_per_key(docs: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Keep the first full row per key. Each task deduplicates locally before the shuffle."""
    rank_col = unique_column_name(docs, "rank")
    return top_n(docs, [key], [order_by], 1, rank_col).drop(rank_col)


def join_by_row_key(docs: DataFrame, refs_df: DataFrame) -> DataFrame:
    """Inner join deduplicated `docs` to the `row` key of `refs_df`, adding its other columns."""
    join_key = unique_column_name(docs, "row")
    payload_col = unique_column_name(docs, "use")
    packed_df = refs_df.select(
        col("row").alias(join_key),
        struct(*refs_df.drop("row").columns).alias(payload_col),
    )
    joined_df = first_row_per_key(
        docs.withColumn(join_key, row_key()), join_key, join_key
    ).join(packed_df, join_key)
    return with_struct_fields(joined_df, col(payload_col)).drop(join_key, payload_col)


def with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index within each group of duplicate rows."""
    # Explode in two steps to keep array sizes bounded regardless of the number of duplicates.
    last_idx = col("count") - 1
    chunk_start = col("first")
    chunk_starts = explode(sequence(lit(0), last_idx, lit(_COPIES_PER_ARRAY)))
    copy_idx = explode(
        sequence(chunk_start, least(chunk_start + _COPIES_PER_ARRAY - 1, last_idx))
    )
    counts_df = rows.groupBy(*rows.columns).count().withColumn("first", chunk_starts)
    return counts_df.select(*rows.columns, copy_idx.alias("copy"))


def with_offsets(
    rows: DataFrame,
    group: Sequence[str],
    id_columns: Sequence[str],
    *,
    size: str | None = None,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add `offset`: the cumulative `size`, or count, of the preceding rows in each group.

    Rows are ordered by `first_by`, then pseudorandomly based only on `id_columns`, so the order is
    deterministic across reruns and task retries. Rows are hashed into 4,096 buckets and summed per
    bucket. Only a group's bucket totals go to a single task, so groups can be arbitrarily large.
    """
    weight = col(size) if size else lit(1)
    bucket = struct(
        struct(lit(0), *group).alias("group"),
        struct(*first_by, pmod(xxhash64(*id_columns), lit(_LANES))).alias("place"),
    )
    bucketed_df = rows.withColumn("lane", bucket)
    group_window = Window.partitionBy("lane.group").orderBy("lane.place")
    bucket_offsets_df = (
        bucketed_df.groupBy("lane")
        .agg(F.sum(weight).alias("total"))
        .select(
            "lane", (F.sum("total").over(group_window) - col("total")).alias("offset")
        )
    )
    offset_in_bucket = (
        F.sum(weight).over(Window.partitionBy("lane").orderBy(*id_columns)) - weight
    )
    joined_df = bucketed_df.join(hint_shuffle_hash(bucket_offsets_df), "lane")
    return joined_df.withColumn("offset", col("offset") + offset_in_bucket).drop("lane")
