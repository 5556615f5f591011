"""Safe casts for crawled strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from viewledger.functions.dates import to_utc_date

# Up to 18 digits always fit in 64 bits. Unlike `$`, `\z` does not accept a trailing newline.
_COUNTER_PATTERN = r"\A[0-9]{1,18}\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
)


def counter(name: str) -> Column:
    """Cast a cumulative counter column from digit-only strings to 64-bit integers."""
    raw_value = col(name)
    return when(raw_value.rlike(_COUNTER_PATTERN), raw_value.cast("long"))


def utc_time(name: str) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ssZ` strings, with optional fractional seconds, as timestamps."""
    raw_value = col(name)
    return when(
        raw_value.rlike(_UTC_TIMESTAMP_PATTERN), raw_value.try_cast("timestamp")
    )


def parse_utc_date(name: str) -> Column:
    """Parse a column of timestamp strings into UTC dates."""
    return to_utc_date(utc_time(name))
