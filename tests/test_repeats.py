"""Tests for separating rows with unique keys from potential duplicates."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, create_df, collect_sorted_rows
from viewledger.operators import repeats
from viewledger.operators.repeats import RepeatedKeys


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS])
def test_no_duplicates_are_missed_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    keys = [*range(300), *range(40), *[7] * 200, None, None]
    df = create_df(spark, "n int, key long", list(enumerate(keys)))
    repeated_keys = RepeatedKeys(["key"], df)
    assert_rows(
        repeated_keys.lone(df).union(repeated_keys.contested(df)), enumerate(keys)
    )
    unique_keys = {key for _, key in collect_sorted_rows(repeated_keys.lone(df))}
    assert unique_keys and unique_keys <= set(range(40, 300))


def test_detects_duplicates_across_dataframes_with_different_key_types(spark):
    int_df = create_df(spark, "key int", [(1,), (2,)])
    long_df = create_df(spark, "key long", [(2,), (3,)])
    repeated_keys = RepeatedKeys(["key"], int_df, long_df)
    for df, unique_key in ((int_df, 1), (long_df, 3)):
        assert_rows(repeated_keys.lone(df), [(unique_key,)])
        assert_rows(repeated_keys.contested(df), [(2,)])


def test_reference_keys_count_as_duplicates_only_when_present_in_input(spark):
    df = create_df(spark, "key long", [(1,), (2,), (3,), (3,)])
    reference_df = create_df(spark, "key long", [(2,), (4,), (4,)])
    with RepeatedKeys(["key"], df, rivals=reference_df).stored() as repeated_keys:
        assert_rows(repeated_keys.lone(df), [(1,)])
        assert_rows(repeated_keys.contested(reference_df), [(2,)])


def test_rows_outside_checked_range_are_treated_as_unique(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", 1)
    in_range_rows = [(key,) for key in range(200)] * 2
    out_of_range_rows = [(None,), (200,), (201,)]
    df = create_df(spark, "key long", in_range_rows + out_of_range_rows)
    repeated_keys = RepeatedKeys(["key"], df, within=col("key") < 200)
    assert_rows(repeated_keys.lone(df), out_of_range_rows)
    assert_rows(repeated_keys.contested(df), in_range_rows)
