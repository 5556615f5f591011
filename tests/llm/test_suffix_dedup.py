import random
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.support import (
    sorted_distinct_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from viewledger.llm.suffix_dedup.removal import remove_duplicate_substrings


def brute_force_substring_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_documents(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            len(data),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            retained_bytes,
        )
    return Counter((row[0], *results[row]) for row in rows)


def summary(result):
    return Counter(
        (row.doc_id, row.n_bytes, len(row.removed_spans), bytes(row.kept))
        for row in result
    )


def make_overlapping_documents():
    """Build documents by concatenating overlapping substrings of a few passages, plus edge cases."""
    rng = random.Random(5)
    passages = [random_text(seed, 70) for seed in range(4)]

    def sample_substring():
        start = rng.randint(0, 250)
        return rng.choice(passages)[start : start + rng.randint(60, 220)]

    rows = [
        (n, "".join(sample_substring() + random_text(n * 9 + k, k) for k in range(4)))
        for n in range(40)
    ]
    rows += [
        (50, "a" * 350),
        (51, "ab" * 60),
        (52, "a" * 99),
        (53, "a" * 100),
        (54, rows[7][1]),
    ]
    return [
        *rows,
        rows[2],
        (None, rows[1][1] + "tail"),
        (60, None),
        (61, ""),
        (-1, passages[0]),
    ]


@pytest.mark.parametrize("settings", [{}, {"anchor_shares": (), "seed_bytes": 4}])
def test_matches_brute_force_with_and_without_anchor_pruning(spark, settings):
    rows = make_overlapping_documents()
    result = remove_duplicate_substrings(table(spark, rows), **settings).collect()
    assert summary(result) == brute_force_substring_dedup(rows, 100)


def test_short_windows_over_binary_alphabet(spark):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(30)]
    result = remove_duplicate_substrings(
        table(spark, rows), 11, anchor_shares=[0.4], seed_bytes=3
    ).collect()
    assert summary(result) == brute_force_substring_dedup(rows, 11)


def test_handles_very_long_text_and_conflicting_columns(spark):
    text = random_text(3, 40_000)
    rows = [
        (1, text + text[50_000:70_000]),
        (2, "start " + text[100_000:250_000] + " end"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "data", "found", "origin", "kept"
    )
    result = remove_duplicate_substrings(docs).collect()
    assert summary(result) == brute_force_substring_dedup(rows, 100)
    assert {(row.data, row.found, row.origin) for row in result} == {("mine",) * 3}


def test_empty_table(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
