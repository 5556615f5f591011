"""Parsing of object paths in a data lake with one file per table and day."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, substring_index

_MONTH_PARTITION_PATTERN = "/year=([0-9]{4})/month=([0-9]{2})/"
_DATED_FILE_PATTERN = rf"(?s){_MONTH_PARTITION_PATTERN}.*([0-9]{{8}})\.parquet\z"


def _extract_group(path: Column | str, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(path, pattern, group), lit(""))


def top_folder(path: Column | str) -> Column:
    """Return the segment before the first slash, or the whole path if there is no slash."""
    return substring_index(path, "/", 1)


def extract_file_date_key(path: Column | str) -> Column:
    """Extract the eight-digit date suffix of a Parquet file name in a year/month partition."""
    return _extract_group(path, _DATED_FILE_PATTERN, 3)


def folder_year(path: Column | str) -> Column:
    """Extract the year partition value as a string."""
    return _extract_group(path, _MONTH_PARTITION_PATTERN, 1)


def folder_month(path: Column | str) -> Column:
    """Extract the month partition value as a zero-padded string."""
    return _extract_group(path, _MONTH_PARTITION_PATTERN, 2)
