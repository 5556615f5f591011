"""Window functions that scale to groups of any size.

A standard window sends each group to a single task. Here, rows are sorted across the cluster and
split into blocks. Windows run within each block, and a one-row summary per block propagates
values across block boundaries.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from viewledger.sources.scratch import materialize

BLOCK_ROWS = 32_768


class _BlockwiseWindow(NamedTuple):
    """A three-stage window function. Each stage reads the previous one from the output column."""

    summary: Column
    """An aggregate over the rows of one block."""
    carried: Column
    """The value propagated to a block from the other blocks' summaries."""
    result: Column
    """The final value for a row, computed from its block's rows and the propagated value."""


def _within_block_window() -> WindowSpec:
    return Window.partitionBy("_block").orderBy("_place")


def _across_blocks_window() -> WindowSpec:
    return Window.partitionBy("_block.group").orderBy("_block.number")


def _running_sum(name: str, value: Column) -> _BlockwiseWindow:
    return _BlockwiseWindow(
        summary=F.sum(value),
        carried=F.sum(name).over(_across_blocks_window()) - col(name),
        result=col(name) + F.sum(value).over(_within_block_window()),
    )


def _group_total(name: str, value: Column) -> _BlockwiseWindow:
    return _BlockwiseWindow(
        summary=F.sum(value),
        carried=F.sum(name).over(Window.partitionBy("_block.group")),
        result=col(name),
    )


def _adjacent_value(name: str, value: Column, offset: int) -> _BlockwiseWindow:
    """Build a blockwise lead (`offset` 1) or lag (`offset` -1)."""
    boundary_agg = min_by if offset > 0 else max_by
    is_boundary = lead("_place", offset).over(_within_block_window()).isNull()
    return _BlockwiseWindow(
        summary=boundary_agg(value, "_place"),
        carried=lead(name, offset).over(_across_blocks_window()),
        result=when(is_boundary, col(name)).otherwise(
            lead(value, offset).over(_within_block_window())
        ),
    )


def sort_groups(
    rows: DataFrame, group: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `_place`, an ID that increases with `order_cols` in each group. Ties are not allowed.

    The result is materialized because the IDs depend on sampled range boundaries and must be
    the same for every downstream step.
    """
    sorted_df = rows.repartitionByRange(*group, *order_cols).sortWithinPartitions(
        *group, *order_cols
    )
    return materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))


def add_window_columns(
    sorted_df: DataFrame,
    group: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns to the result of `sort_groups`, or to any subset of its rows.

    Each keyword argument maps output column names to expressions: `running` computes an inclusive
    running sum, `total` a group total, `previous` a lag and `following` a lead. Summed values
    must not be null.
    """
    windows = {
        **{name: _running_sum(name, value) for name, value in (running or {}).items()},
        **{name: _group_total(name, value) for name, value in (total or {}).items()},
        **{
            name: _adjacent_value(name, value, -1)
            for name, value in (previous or {}).items()
        },
        **{
            name: _adjacent_value(name, value, 1)
            for name, value in (following or {}).items()
        },
    }
    # Structs containing nulls compare equal, so the join preserves null group keys.
    block_number = expr(f"_place DIV {BLOCK_ROWS} AS number")
    block_rows = sorted_df.withColumn(
        "_block", struct(struct(*group).alias("group"), block_number)
    )
    block_summaries = (
        block_rows.groupBy("_block")
        .agg(*(window.summary.alias(name) for name, window in windows.items()))
        .withColumns({name: window.carried for name, window in windows.items()})
    )
    result_cols = {name: window.result for name, window in windows.items()}
    return (
        block_rows.join(block_summaries, "_block")
        .withColumns(result_cols)
        .drop("_block")
    )


def number_rows(
    rows: DataFrame, group: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    sorted_df = sort_groups(rows, group, order_cols)
    return add_window_columns(sorted_df, group, running={name: lit(1)}).drop("_place")


def summarize(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` of a column's non-null values per group.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This
    counts each value instead and uses the cumulative count to find the one or two middle values.
    """
    value_counts = rows.filter(col(value).isNotNull()).groupBy(*group, value).count()
    count = col("count")
    numeric_value = col(value).cast("double")
    cumulative_counts = add_window_columns(
        sort_groups(value_counts, group, [value]),
        group,
        running={"upto": count},
        total={"size": count},
    )
    midpoint = col("size") / 2
    spans_midpoint = (col("upto") - count <= midpoint) & (midpoint <= col("upto"))
    return cumulative_counts.groupBy(*group).agg(
        F.sum(count).alias("count"),
        (F.sum(numeric_value * count) / F.sum(count)).alias("mean"),
        avg(when(spans_midpoint, numeric_value)).alias("median"),
    )
