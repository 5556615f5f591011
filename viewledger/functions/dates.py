"""Expressions for dates, `yyyyMMdd` date keys and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    lit,
    month,
    quarter,
    replace,
    substring,
    timestamp_seconds,
    unix_seconds,
    weekday,
    year,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return timestamp_seconds(hours * _SECONDS_PER_HOUR)


def date_key_parts(date_key: Column | str) -> dict[str, Column]:
    """Split a date key into the zero-padded year, month and day used in lake partition paths."""
    return {
        "year": substring(date_key, 1, 4),
        "month": substring(date_key, 5, 2),
        "day": substring(date_key, 7, 2),
    }


def date_key_to_date(date_key: Column | str) -> Column:
    """Convert a date key to a date, or null if it is not a valid date."""
    return concat_ws("-", *date_key_parts(date_key).values()).try_cast("date")


def date_to_date_key(date: Column) -> Column:
    """Format a date as a `yyyyMMdd` date key."""
    return replace(date.cast("string"), lit("-"))


def week_of_month(date: Column | str) -> Column:
    """Return the week of the month (1-5). Days 1-7 are week 1, regardless of weekday."""
    return ceil(dayofmonth(date) / 7).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def date_hierarchy(date: Column | str, prefix: str = "") -> dict[str, Column]:
    """Return a date's numeric year, quarter, month and day, in that order."""
    levels = {"year": year, "quarter": quarter, "month": month, "day": dayofmonth}
    return {f"{prefix}{level}": extract(date) for level, extract in levels.items()}


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return year, quarter, month and day columns, with English quarter and month labels."""
    return {
        "year": year(date),
        "quarter_no": quarter(date),
        "quarter_label": concat(lit("Qtr "), quarter(date).cast("string")),
        "month_no": month(date),
        "month_name": date_format(date, "MMMM"),
        "day": dayofmonth(date),
    }
