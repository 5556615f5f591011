"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StringType


def _count_values(df: DataFrame, column: str) -> DataFrame:
    non_null = df.select(col(column).alias("value")).dropna()
    return non_null.groupBy("value").agg(count("*").alias("row_count"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null `value` that occurs more than once, with its `row_count`."""
    return _count_values(df, column).filter(col("row_count") > 1)


def find_orphan_values(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null `value` missing from the parent table, with its `row_count`.

    Aggregating before the join leaves one row per value, so frequent values cause no skew.
    """
    parent_keys = parent_df.select(col(parent_key).alias("value")).distinct()
    return _count_values(df, column).join(parent_keys, "value", "left_anti")


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], payload_cols: Sequence[str]
) -> DataFrame:
    """Return primary key violations: keys that contain a null or are duplicated.

    `distinct_payloads` distinguishes exact duplicates (1) from conflicting rows. Payloads are
    compared by SHA-256 digest to avoid shuffling text.
    """
    digest = unhex(sha2(to_json(struct(*payload_cols)), 256))
    payload_counts = df.groupBy(*key_cols, digest.alias("_payload")).count()
    key_counts = payload_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_payloads")
    )
    problem = when(_has_null(key_cols), "null_key").when(
        col("row_count") > 1, "duplicate_key"
    )
    checked = key_counts.select(
        *key_cols, problem.alias("problem"), "row_count", "distinct_payloads"
    )
    return checked.dropna(subset="problem")


def _has_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def profile_missing_values(df: DataFrame, placeholder: str) -> DataFrame:
    """Count each column's null, empty and placeholder values in a single scan."""
    profiles = []
    for field in df.schema:
        value = col(field.name)
        text = (
            value
            if isinstance(field.dataType, StringType)
            else lit(None).cast("string")
        )
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("null_rows"),
                count_if(text == "").alias("empty_rows"),
                count_if(text == placeholder).alias("placeholder_rows"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_failed_casts(
    df: DataFrame, casts: Mapping[str, Column], *id_cols: str
) -> DataFrame:
    """Return `id_cols`, `column_name` and `bad_value` for each non-null string that casts to null."""
    failures = [
        when(cast.isNull(), col(name)).alias(name) for name, cast in casts.items()
    ]
    unpivoted = df.select(*id_cols, *failures).unpivot(
        id_cols, None, "column_name", "bad_value"
    )
    return unpivoted.filter(col("bad_value").isNotNull())
