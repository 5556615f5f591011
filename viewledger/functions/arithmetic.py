"""Null-safe arithmetic for dashboard measures."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def snapshot_delta(current: Column, previous: Column) -> Column:
    """Return the change between consecutive snapshots, or 0 if either value is null."""
    return coalesce(current - previous, lit(0))


def gain(end_value: Column, start_value: Column) -> Column:
    """Return the change over a period. A null counts as 0; if both are null, return null."""
    return coalesce(end_value - start_value, end_value, -start_value)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 when the divisor is 0 or null."""
    return when(divisor != 0, dividend / divisor).otherwise(0.0)
