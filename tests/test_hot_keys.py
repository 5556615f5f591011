"""Tests for the skew-handling operators, checked against plain Python.

Salt bucket and block sizes are reduced so a few hundred rows exercise the large-scale code paths.
"""

import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, create_df, collect_sorted_rows
from viewledger.operators import joins, ordered, overlap
from viewledger.operators.history import join_as_of


@pytest.fixture(autouse=True)
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 7)


@pytest.fixture
def skewed(spark):
    keys = (
        ["hot"] * 200 + ["unmatched"] * 50 + [None] * 50 + ["cold", "twice", "absent"]
    )
    return create_df(spark, "id long, key string", list(enumerate(keys)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    values = [
        ("hot", 1),
        ("hot", 2),
        ("cold", 3),
        ("twice", 4),
        ("twice", 4),
        (None, 5),
    ]
    lookup_df = create_df(spark, "key string, value long", values)
    salted_df = joins.salted_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows(salted_df, collect_sorted_rows(skewed.join(lookup_df, "key", how)))


def test_add_salt_evenly_distributes_hot_keys_including_null(skewed):
    salted_df = joins.add_salt(
        skewed, ["key"], joins.find_hot_keys(skewed, ["key"]), ["id"]
    )
    assert (
        max(
            size
            for *_, size in collect_sorted_rows(
                salted_df.groupBy("key", "_slice").count()
            )
        )
        <= 20
    )


def test_as_of_join_returns_version_valid_on_each_day(spark):
    days = [None, *(date(2025, 1, day) for day in range(1, 31))]
    df = create_df(spark, "key string, day date", [("hot", day) for day in days])
    version_rows = [("hot", days[5], days[9], "early"), ("hot", days[10], None, "late")]
    versions_df = create_df(
        spark, "key string, start_date date, end_date date, value string", version_rows
    )
    hot_keys = joins.find_hot_keys(df, ["key"])
    joined_df = join_as_of(
        df, versions_df, "key", "day", spread_by=["day"], hot=hot_keys
    )
    expected_values = [None] * 5 + ["early"] * 5 + ["late"] * 21
    assert_rows(joined_df.select("day", "value"), zip(days, expected_values))


@pytest.fixture
def groups():
    rng = random.Random(1)
    sizes = {"hot": 300, "odd": 31, "pair": 2, "single": 1, None: 12}
    values = {
        name: [rng.randrange(-5, 60) for _ in range(size)]
        for name, size in sizes.items()
    }
    return values | {"constant": [10**17] * 20}


def test_window_columns_are_correct_across_block_boundaries(spark, groups):
    rows = [
        (name, n, value)
        for name, values in groups.items()
        for n, value in enumerate(values)
    ]
    value = col("value")
    result_df = ordered.add_window_columns(
        ordered.sort_groups(
            create_df(spark, "name string, n int, value long", rows), ["name"], ["n"]
        ),
        ["name"],
        running={"upto": value},
        total={"all": value},
        previous={"before": value},
        following={"after": value},
    )
    expected = [
        (name, n, running_total, sum(values), lag_value, lead_value)
        for name, values in groups.items()
        for n, (running_total, lag_value, lead_value) in enumerate(
            zip(accumulate(values), [None, *values], [*values[1:], None])
        )
    ]
    assert_rows(
        result_df.select("name", "n", "upto", "all", "before", "after"), expected
    )


def test_medians_are_exact(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = ordered.summarize(
        create_df(spark, "name string, value long", rows), ["name"], "value"
    )
    expected = [
        (name, len(values), statistics.fmean(values), float(statistics.median(values)))
        for name, values in groups.items()
    ]
    assert_rows(result_df, expected)


def test_two_sided_salted_join_matches_unsalted_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_GRID_SLICE", 30)
    right_df = skewed.filter("id % 3 = 0").withColumnRenamed("id", "other_id")
    salted_df = joins.two_sided_salted_join(
        skewed, right_df, ["key"], ["id"], ["other_id"]
    )
    assert_rows(salted_df, collect_sorted_rows(skewed.join(right_df, "key")))


def assert_exact_overlaps(spark, members_by_group):
    expected = []
    for name, members in members_by_group.items():
        overlaps = sorted(
            (-len(members & members_by_group[other]), other)
            for other in members_by_group
            if other != name
        )
        expected += [
            (
                name,
                rank,
                other,
                -negated_count,
                -negated_count / len(members | members_by_group[other]),
            )
            for rank, (negated_count, other) in enumerate(overlaps[:5], start=1)
            if negated_count
        ]
    rows = [
        (name, member)
        for name, members in members_by_group.items()
        for member in [*members, *members, None]
    ]
    memberships_df = create_df(spark, "group string, member string", rows)
    assert_rows(overlap.top_overlaps(memberships_df, 5), expected)


@pytest.mark.parametrize(
    ("hub_reach", "most_reach"), [(1, 3), (1, 30), (12, 3), (1000, 3)]
)
def test_top_overlaps_are_exact_regardless_of_hub_count(
    spark, monkeypatch, hub_reach, most_reach
):
    monkeypatch.setattr(overlap, "HUB_REACH", hub_reach)
    rng = random.Random(hub_reach)
    names = [f"g{n}" for n in range(70)]
    members_by_group = defaultdict(set, alone={"hermit"})
    degrees = [
        70,
        70,
        50,
        35,
        20,
        13,
        *rng.choices([1, 2, 2, most_reach], k=30 * most_reach),
    ]
    for member, degree in enumerate(degrees):
        for name in rng.sample(names, degree):
            members_by_group[name].add(f"m{member}")
    assert_exact_overlaps(spark, members_by_group)


def test_hubs_outside_bitmask_are_pruned_when_threshold_is_unreachable(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "HUB_REACH", 10)
    # Each cluster of six groups shares 60 members, and each of 100 hubs is in 30 of the 120 groups.
    rng = random.Random(0)
    candidate_dfs = []
    original_fn = overlap._further_partners
    members_by_group = {
        f"g{n}": {f"circle {n // 6}, {m}" for m in range(60)} for n in range(120)
    }
    for hub in range(100):
        for name in rng.sample(sorted(members_by_group), 30):
            members_by_group[name].add(f"hub {hub}")

    def capture_candidates(*args):
        candidate_dfs.append(original_fn(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_further_partners", capture_candidates)
    assert_exact_overlaps(spark, members_by_group)
    assert [pairs_df.count() for pairs_df in candidate_dfs] == [0]


def test_threshold_from_lowest_degree_hub_prunes_most_hub_memberships(
    spark, monkeypatch
):
    rng = random.Random(1)
    names = [f"g{n}" for n in range(1000)]
    members_by_group = defaultdict(set)
    candidate_counts = []
    original_fn = overlap._hub_partners
    for hub in range(40):
        for name in rng.sample(names, 300):
            members_by_group[name].add(f"hub {hub}")

    def count_candidates(memberships_df, *args):
        candidate_counts.append(memberships_df.filter("bit_count(kind) >= bar").count())
        return original_fn(memberships_df, *args)

    monkeypatch.setattr(overlap, "_hub_partners", count_candidates)
    assert_exact_overlaps(spark, members_by_group)
    assert sum(candidate_counts) < 40 * 300 / 2
