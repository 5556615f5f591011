"""Type 2 slowly changing dimensions (SCD2): one row per period in which a key's values are unchanged.

Tracked columns are compared individually with null-safe equality. Reverting to earlier values
starts a new version. Both builders require a `start_date` column and add `version_no`, `end_date`
and `is_active` to the rows that start a version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from viewledger.operators.joins import replicate_for_salts, add_salt
from viewledger.operators.ordered import add_window_columns, sort_groups


def _validity_columns(next_start: Column) -> dict[str, Column]:
    # A version superseded on its start date ends on that date, not the day before.
    end_date = greatest(date_sub(next_start, 1), "start_date")
    return {
        "end_date": when(next_start.isNotNull(), end_date),
        "is_active": next_start.isNull(),
    }


def scd2_from_snapshots(
    snapshots: DataFrame, key_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD2 history from snapshots with one row per key and day, which bounds window size."""
    state = struct(*tracked_cols)
    window = Window.partitionBy(*key_cols).orderBy("start_date")
    with_previous = snapshots.withColumn("_before", lag(state).over(window))
    versions = with_previous.filter(~state.eqNullSafe(col("_before"))).drop("_before")
    validity = _validity_columns(lead("start_date").over(window))
    return versions.withColumns({"version_no": row_number().over(window), **validity})


def scd2_from_changes(
    changes: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Build an SCD2 history from change records, applied in `order_by` order.

    A key can have any number of changes per day, so its rows are processed in blocks.
    """
    state = struct(*tracked_cols)
    ordered = sort_groups(changes.distinct(), key_cols, order_by)
    with_previous = add_window_columns(ordered, key_cols, previous={"_before": state})
    versions = add_window_columns(
        with_previous.filter(~state.eqNullSafe(col("_before"))),
        key_cols,
        running={"_number": lit(1)},
        following={"_next_start": col("start_date")},
    )
    columns = {
        "version_no": col("_number").cast("int"),
        **_validity_columns(col("_next_start")),
    }
    return versions.withColumns(columns).select(*changes.columns, *columns)


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key_col: str,
    date_col: str,
    *,
    spread_by: Sequence[str],
    hot: DataFrame,
) -> DataFrame:
    """Left join each row to the version of its key that was valid on `date_col`.

    `spread_by` and `hot` control how the hot keys of `df` are salted, as in `salted_join`.
    """
    lookup = replicate_for_salts(versions, [key_col], hot).withColumnsRenamed(
        {key_col: "_key", "_slice": "_copy"}
    )
    conditions = [
        col(key_col) == col("_key"),
        col("_slice") == col("_copy"),
        col(date_col).between(col("start_date"), coalesce("end_date", date_col)),
    ]
    joined = add_salt(df, [key_col], hot, spread_by).join(lookup, conditions, "left")
    return joined.drop("_key", "_copy", "_slice")
