"""Boundary-value tests for column expressions."""

import hashlib
from datetime import date, datetime

from pyspark.sql.functions import col

from tests.support import assert_rows, create_df
from viewledger.functions.arithmetic import snapshot_delta, gain, safe_divide
from viewledger.functions.casts import counter, parse_utc_date, utc_time
from viewledger.functions.dates import (
    date_key_to_date,
    truncate_to_utc_hour,
    week_of_month,
    week_start,
)
from viewledger.functions.durations import duration_group, duration_seconds
from viewledger.functions.hashing import row_hash
from viewledger.functions.paths import extract_file_date_key
from viewledger.functions.text import words


def assert_expression_results(spark, expression, cases):
    input_df = create_df(spark, "text string", [(text,) for text in cases])
    assert_rows(input_df.select("text", expression), cases.items())


def test_counter_requires_1_to_18_ascii_digits(spark):
    valid = {"0": 0, "007": 7, "4294967296": 2**32, "9" * 18: 10**18 - 1}
    invalid = dict.fromkeys(
        [None, "", "9" * 19, "-1", "+1", " 1", "1\n", "1.0", "1,204", "٣", "N/A"]
    )
    assert_expression_results(spark, counter("text"), valid | invalid)


def test_parses_timestamps_as_utc(spark):
    valid = {
        "2024-01-05T23:30:00Z": datetime(2024, 1, 5, 23, 30),
        "2024-01-05T00:00:00.25Z": datetime(2024, 1, 5, 0, 0, 0, 250_000),
    }
    invalid = dict.fromkeys(
        [None, "", "N/A", "2024", "2024-01-05", "2024-02-30T00:00:00Z"]
    )
    assert_expression_results(spark, utc_time("text"), valid | invalid)


def test_dates_and_hours_ignore_session_time_zone(spark):
    date_cases = {
        "2024-01-05T00:10:00Z": date(2024, 1, 5),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert_expression_results(spark, parse_utc_date("text"), date_cases)
    assert_expression_results(
        spark,
        truncate_to_utc_hour(utc_time("text")),
        {"2024-01-05T00:59:59Z": datetime(2024, 1, 5)},
    )


def test_date_key_requires_valid_calendar_date(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "20241301": None,
        None: None,
    }
    assert_expression_results(spark, date_key_to_date("text"), cases)


def test_week_of_month_and_week_start(spark):
    date_col = date_key_to_date("text")
    assert_expression_results(
        spark, week_of_month(date_col), {"20240907": 1, "20240908": 2, "20240929": 5}
    )
    week_starts = {"20241230": date(2024, 12, 30), "20250105": date(2024, 12, 30)}
    assert_expression_results(spark, week_start(date_col), week_starts)


def test_parses_durations_to_whole_seconds(spark):
    valid = {
        "PT15S": 15,
        "PT1H2M3S": 3723,
        "P1DT2H": 93_600,
        "P1W": 604_800,
        "P0D": 0,
        "PT1.9S": 1,
    }
    invalid = [
        "P",
        "PT",
        "P1DT",
        "P1M",
        "P1Y2D",
        "PT1.5M",
        "pt1s",
        "PT1S\n",
        "PT1S1M",
        "junk",
        None,
    ]
    overflowing = [f"P{'9' * 17}W", f"PT{'9' * 30}S"]
    assert_expression_results(
        spark,
        duration_seconds(col("text")),
        valid | dict.fromkeys(invalid + overflowing),
    )


def test_duration_groups_include_their_upper_bound(spark):
    cases = {
        None: "1. <=5m",
        "300": "1. <=5m",
        "301": "2. 5m-15m",
        "900": "2. 5m-15m",
        "1800": "3. 15m-30m",
        "3600": "4. 30m- 60m",
        "3601": "5. >60m",
    }
    assert_expression_results(spark, duration_group("text"), cases)


def test_row_hash_is_sha256_of_concatenated_columns(spark):
    df = create_df(spark, "a string, b long, c string", [("Dễ ", 7, None)])
    expected = hashlib.sha256("Dễ 7None".encode()).hexdigest()
    assert_rows(df.select(row_hash(["a", "b", "c"])), [(expected,)])


def test_file_date_key_requires_date_partitions_and_exact_suffix(spark):
    cases = {
        "v/year=2024/month=01/v20240105.parquet": "20240105",
        "v/year=2024/month=01/day=05/v199999999.parquet": "99999999",
        "v/v20240105.parquet": None,
        "v/year=2024/month=01/v20240105.parquet.tmp": None,
        "v/year=2024/month=01/v20240105.PARQUET": None,
    }
    assert_expression_results(spark, extract_file_date_key("text"), cases)


def test_null_handling_in_measures(spark):
    df = create_df(
        spark, "a long, b long", [(6, 4), (6, None), (None, 4), (None, None), (6, 0)]
    )
    a, b = col("a"), col("b")
    expected = [(2, 2, 1.5), (0, 6, 0.0), (0, -4, None), (0, None, 0.0), (6, 6, 0.0)]
    assert_rows(
        df.select(snapshot_delta(a, b), gain(a, b), safe_divide(a, b)), expected
    )


def test_tokenization_strips_markup_and_urls(spark):
    # Synthetic comment text.
    comment = '<a href="https://x.example">1:23</a><b>Rất</b>&amp;hay<br>ЖУК <3 https://x.example'
    assert_expression_results(
        spark, words("text"), {comment: ["rất", "hay", "жук"], "": [], None: None}
    )
