"""Join and union helpers that tolerate skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_SLICE = 10_000
ROWS_PER_GRID_SLICE = 1_000
_MAX_SLICES = 16_384
_MAX_HOT_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, recording each one's name in a leading column named by `label`."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def broadcast_join_days(
    rows: DataFrame, days: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join to a table with one row per day.

    That table's size depends on the date range, not the data volume, so it is safe to broadcast.
    Shuffling on the date would send each day's rows to a single task.
    """
    return rows.join(broadcast(days), on, how)


def find_hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    rows_per_salt: int | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets each needs.

    For pre-aggregated input, pass the counts as `rows` and the count column as `counted_in`. Only
    the 10,000 most frequent keys are returned, which bounds the broadcast size. Any other key
    accounts for less than 0.01% of the rows and is joined without salting.
    """
    rows_per_salt = rows_per_salt or ROWS_PER_SLICE
    frequency = F.sum(counted_in) if counted_in else count("*")
    counts = (
        rows.groupBy(*on)
        .agg(frequency.alias("_rows"))
        .filter(col("_rows") > rows_per_salt)
    )
    salt_count = least(ceil(col("_rows") / rows_per_salt), lit(_MAX_SLICES))
    top_keys = counts.orderBy(desc("_rows"), *on).limit(_MAX_HOT_KEYS)
    return top_keys.select(struct(*on).alias("_hot_key"), salt_count.alias("_slices"))


def _with_salt_count(rows: DataFrame, on: Sequence[str], hot: DataFrame) -> DataFrame:
    joined = rows.join(broadcast(hot), struct(*on) == col("_hot_key"), "left")
    return joined.drop("_hot_key").fillna({"_slices": 1})


def add_salt(
    rows: DataFrame, on: Sequence[str], hot: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add the salt column `_slice`. It is hashed, not random, so task retries are deterministic."""
    with_counts = _with_salt_count(rows, on, hot)
    return with_counts.withColumn("_slice", pmod(xxhash64(*spread_by), "_slices")).drop(
        "_slices"
    )


def replicate_for_salts(
    lookup: DataFrame, on: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Replicate each row once per salt value of its key, adding the salt as `_slice`."""
    salts = explode(sequence(lit(0), col("_slices") - 1))
    return _with_salt_count(lookup, on, hot).withColumn("_slice", salts).drop("_slices")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, on, how)`, salting the hot keys of `rows` to avoid skew.

    `lookup` should have few rows per key, and `how` must be inner or any kind of left join. The
    `spread_by` columns distinguish rows that share a key. If `rows` is expensive to compute twice,
    pass as `hot` the result of `find_hot_keys` on a cheaper DataFrame with a similar distribution.
    Hot keys affect only the partitioning, never the result.
    """
    hot = find_hot_keys(rows, on) if hot is None else hot
    salted = add_salt(rows, on, hot, spread_by)
    return salted.join(replicate_for_salts(lookup, on, hot), [*on, "_slice"], how).drop(
        "_slice"
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_spread_by: Sequence[str],
    right_spread_by: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    Each side's hot keys are salted by its own columns and replicated across the other side's
    salts, so every pair of salt buckets has its own join key.
    """
    left_hot, right_hot = (
        find_hot_keys(side, on, ROWS_PER_GRID_SLICE) for side in (left, right)
    )
    left = add_salt(left, on, left_hot, left_spread_by).withColumnRenamed(
        "_slice", "_row"
    )
    right = replicate_for_salts(right, on, left_hot).withColumnRenamed("_slice", "_row")
    salted_sides = replicate_for_salts(left, on, right_hot), add_salt(
        right, on, right_hot, right_spread_by
    )
    return (
        salted_sides[0]
        .join(salted_sides[1], [*on, "_row", "_slice"])
        .drop("_row", "_slice")
    )
