"""Column expressions for arrays of spans: structs with a zero-based `start` and exclusive `end`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_bounds(bounds: Column) -> Column:
        # With starts and ends sorted separately, a span ends where the next start exceeds an end.
        starts = F.filter(
            bounds.low, lambda start, i: (i == 0) | (start > get(bounds.high, i - 1))
        )
        ends = F.filter(
            bounds.high,
            lambda end, i: coalesce(get(bounds.low, i + 1) > end, lit(True)),
        )
        return arrays_zip(starts, ends).cast("array<struct<start: int, end: int>>")

    low = sort_array(spans["start"]).alias("low")
    high = sort_array(spans["end"]).alias("high")
    # Bind the sorted arrays to a lambda argument so they are evaluated once, not per element.
    return transform(array(struct(low, high)), merge_bounds)[0]


def replace_spans(value: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in a string or binary column and return the result as a string.

    `spans` must be sorted and merged, as returned by `merge_spans`.
    """
    retained_parts = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(value)),
        lambda start, end: substring(value, start + 1, end - start).cast("string"),
    )
    return when(value.isNotNull(), array_join(retained_parts, replacement))
