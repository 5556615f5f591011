"""Top-N selection and deduplication per group.

Spark plans a filter on a small `row_number` as a group limit that also runs before the shuffle.
Each task therefore shuffles at most `n` rows per group, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `n` rows per group by `order`, with a 1-based rank in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the entire first row in `order`."""
    return top_n(rows, key, order, 1, "_rank").drop("_rank")


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the entire last row in `order`."""
    return keep_first(rows, key, [desc(name) for name in order])


def drop_exact_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates, assuming that rows with the same `key` are identical.

    On wide rows this takes about half the time of `dropDuplicates`, which aggregates every column.
    """
    return keep_first(rows, key, key)
