import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import random_text, table, with_conflicting_columns
from viewledger.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_simhash(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4:
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    ids = [{rows[i][0] for i in group} - {None} for group in groups]
    return Counter(
        (row[0], fingerprints[i], min(ids[i], default=None))
        for i, row in enumerate(rows)
    )


def make_near_duplicate_chains():
    """Build chains of texts that each replace one word of the previous text, plus edge cases."""
    rng, rows = random.Random(1), []
    for seed in range(6):
        words = random_text(seed, 400).split()
        for _ in range(20):
            words[rng.randrange(len(words))] = random_text(rng.random(), 1)
            rows.append((rng.randrange(10**9), " ".join(words)))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two\x0bWORDS"),
        (5, "two words"),
    ]
    edge_cases += [(6, "É"), (7, "é")]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (None, rows[1][1]),
        (None, "alone"),
        (8, random_text(99, 70_000)),
    ]


@pytest.mark.parametrize("bucket_rows", [4096, 2])
def test_groups_match_brute_force_with_and_without_bucket_splitting(spark, bucket_rows):
    rows = make_near_duplicate_chains()
    result = near_duplicate_groups(
        table(spark, rows), bucket_rows=bucket_rows
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == brute_force_duplicate_groups(rows)


def test_masks_cover_all_four_bit_differences():
    single_bits = [1 << bit for bit in range(64)]
    differences = np.array(list(map(sum, combinations(single_bits, 4))), "u8")
    masks = np.array(covering_masks(4)).astype("u8")
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    refined_masks = np.array(covering_masks(4, covering_masks(4)[7])).astype("u8")
    assert (
        ((differences[differences & masks[7] == 0, None] & refined_masks) == 0)
        .any(axis=1)
        .all()
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    text = random_text(1, 300)
    rows = [(5, text), (3, text.replace("a", "A")), (3, "other"), (9, None)]
    docs = table(spark, [*rows, *rows, (None, "")])
    docs = with_conflicting_columns(docs, "document", "_rank", "doc")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        row + ("mine",) * 3 for row in rows[1:]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
