import random
import re
import string
from collections import Counter

import pytest

from tests.llm.support import random_text, table, with_conflicting_columns
from viewledger.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500])
def test_matches_brute_force_with_single_or_chunked_broadcast(spark, broadcast_bytes):
    rng = random.Random(4)
    items = [(n, random_text(n, 30)) for n in (2, 10, 33)]
    items += [
        (4, "Short, ITEM"),
        (5, "x1"),
        (6, ""),
        (7, None),
        (8, "?!"),
        (None, "no id here"),
    ]
    items += [items[0], (9, items[1][1][40:]), (11, "ÉTÉ 😀 — ok")]
    fragments = ["short item", "SHORT-item", "x1", "x12", "no id here"]
    fragments += ["été 😀 — ok", "ÉtÉ 😀 — OK", "short"]

    def sample_fragment():
        start = rng.randint(0, 90)
        return rng.choice(
            [rng.choice(items[:3])[1][start : start + 90], rng.choice(fragments)]
        )

    rows = [(n, ".\n".join(sample_fragment() for _ in range(n % 5))) for n in range(80)]
    rows += [(90, "short"), (91, "item"), (92, None), (None, "x1"), rows[4]]
    rows += [(93, f"{random_text(7, 30_000)} {items[2][1]}")]
    docs = table(spark, rows).coalesce(2)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    result = find_contamination(
        docs, benchmark, broadcast_bytes=broadcast_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in result
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_hash_collision_is_not_a_match(spark):
    # Complementary Thue-Morse words collide under any polynomial hash modulo 2**64.
    word, complement = (
        "".join(alphabet[n.bit_count() % 2] for n in range(4096))
        for alphabet in ("ab", "ba")
    )
    docs = table(spark, [(1, word), (2, complement)])
    benchmark = table(spark, [(1, word)], BENCHMARK_SCHEMA)
    assert [row.n_hit for row in find_contamination(docs, benchmark).collect()] == [
        1,
        0,
    ]


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = table(spark, [(1, "what is two plus two")], BENCHMARK_SCHEMA)
    rows = [(1, "😀 Quiz: What is two, plus TWO? Four."), (2, "what is two"), (3, None)]
    docs = with_conflicting_columns(table(spark, rows), "hits", "record", "n_hit")
    cleaned = (
        remove_contaminated_spans(find_contamination(docs, benchmark))
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == ["😀 Quiz: ? Four.", "what is two", None]
    assert (cleaned[0].hits, cleaned[0].record, cleaned[0].n_hit) == ("mine", "mine", 5)
    assert drop_contaminated(docs, benchmark).collect() == docs.collect()[1:]


def test_empty_tables(spark):
    docs = table(spark, [(1, "some text")])
    benchmark = table(spark, [(1, "some text")], BENCHMARK_SCHEMA)
    assert find_contamination(table(spark, []), benchmark).collect() == []
    assert find_contamination(docs, table(spark, [], BENCHMARK_SCHEMA)).first()[2:] == (
        2,
        0,
        [],
        [],
    )
