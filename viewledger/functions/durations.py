"""Parsing and bucketing of video durations."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    try_add,
    try_multiply,
    when,
)

# The lookaheads require at least one component after `P` and after `T`.
_ISO_DURATION_PATTERN = (
    r"\AP(?!\z)(?:([0-9]+)W)?(?:([0-9]+)D)?"
    r"(?:T(?!\z)(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:\.[0-9]+)?S)?)?\z"
)
_UNIT_SECONDS = (604_800, 86_400, 3_600, 60, 1)

# Dashboard duration buckets: (inclusive upper bound in seconds, display label).
DURATION_BUCKETS = (
    (300, "1. <=5m"),
    (900, "2. 5m-15m"),
    (1800, "3. 15m-30m"),
    (3600, "4. 30m- 60m"),
)
LONGEST_DURATION_BUCKET = "5. >60m"


def duration_seconds(iso_duration: Column) -> Column:
    """Convert an ISO 8601 duration such as `PT5M1S` to whole seconds.

    Returns null for malformed input and for years or months, which have no fixed length.
    """
    parts = []
    for group, seconds in enumerate(_UNIT_SECONDS, start=1):
        digits = concat(
            lit("0"), regexp_extract(iso_duration, _ISO_DURATION_PATTERN, group)
        )
        parts.append(try_multiply(digits.try_cast("long"), lit(seconds)))
    return when(iso_duration.rlike(_ISO_DURATION_PATTERN), reduce(try_add, parts))


def duration_group(seconds_col: str) -> Column:
    """Return the duration bucket for a numeric or string column of seconds. Null counts as 0."""
    duration = coalesce(col(seconds_col).cast("long"), lit(0))
    buckets = [when(duration <= bound, label) for bound, label in DURATION_BUCKETS]
    return coalesce(*buckets, lit(LONGEST_DURATION_BUCKET))
