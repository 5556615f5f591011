from collections import Counter

import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from viewledger.llm import mixing

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"big": 2, "small": 2, "tiny": 5, None: 1}


def make_corpus_rows():
    """Build rows whose words encode their source, document and position, so samples are traceable."""

    def make_row(doc_id, source, num_words):
        return (
            doc_id,
            "\n".join(f"{source}/{doc_id}/{n}" for n in range(num_words)),
            source,
        )

    rows = [make_row(n, "big", n * 7 % 90) for n in range(60)] + [
        make_row(99, "big", 20_000)
    ]
    rows += [make_row(100 + n, "small", 140 + n) for n in range(50)]
    rows += [
        make_row(200, "tiny", 25),
        make_row(200, "tiny", 25),
        make_row(None, None, 9000),
    ]
    return [
        *rows,
        (300, None, "big"),
        (301, "", "blank"),
        make_row(302, "unweighted", 9),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    df = table(spark, make_corpus_rows(), SCHEMA)
    return with_conflicting_columns(df, "row", "parts", "words", "size", "use")


@pytest.fixture(scope="module")
def plan(docs):
    corpus_stats = mixing.compute_corpus_stats(docs)
    return mixing.mix_sources(corpus_stats, WEIGHTS, block_words=32, shard_blocks=100)


def test_each_source_meets_target_word_count(plan):
    rows = mixing.count_sampled_words(plan).collect()
    expected = Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in make_corpus_rows()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    targets = {row.source: row.target for row in rows}
    assert (targets["tiny"], targets["blank"], targets["unweighted"]) == (150, 0, 0)
    assert targets["small"] == pytest.approx(2 * targets[None])
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == round(target)
    assert all(row.taken <= 3 * row.size for row in rows)


def test_packed_blocks_and_mixed_documents_contain_same_words(docs, plan):
    blocks = mixing.packed_blocks(docs, plan).collect()
    mixed = mixing.mixed_documents(docs, plan).collect()
    packed_counts = Counter(word for block in blocks for word in block.words)
    assert packed_counts == Counter(word for row in mixed for word in row.text.split())
    assert {row[-5:] for row in mixed} == {("mine",) * 5}
    assert sorted(block.shard * 100 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 32 for block in blocks) <= 8
    assert all(
        len({word.split("/")[0] for word in block.words}) == 1 for block in blocks
    )
    assert {
        count for word, count in packed_counts.items() if word.startswith("small")
    } == {1, 2}


def test_plan_is_deterministic_after_repartitioning(docs, plan):
    corpus_stats = mixing.compute_corpus_stats(docs.repartition(3))
    rerun_plan = mixing.mix_sources(
        corpus_stats, WEIGHTS, block_words=32, shard_blocks=100
    )
    assert Counter(rerun_plan.pieces.collect()) == Counter(plan.pieces.collect())


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    sizes = {"a": 1, "b": 10, "c": 89}
    weights = {"a": 5, "b": 2, "c": 1}
    assert mixing.capped_targets(sizes, weights, 100, 3) == {"a": 3, "b": 30, "c": 67}


def test_shards_sample_all_blocks_proportionally_without_replacement():
    totals = np.array([5000, 0, 2000, 1003])
    cumulative_counts = np.zeros(4, int)
    for shard in range(9):
        offsets, counts = mixing.shard_counts(totals, shard, 1000, seed=1)
        assert (offsets == cumulative_counts).all()
        assert shard == 8 or (counts.sum() == 1000 and abs(counts[0] - 625) < 80)
        cumulative_counts += counts
    assert (cumulative_counts == totals).all()


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_permutations_are_one_to_one(size):
    permuted = mixing.permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(permuted, range(size))[0, 1]) < 0.1


def test_empty_table(spark):
    plan = mixing.mix_sources(
        mixing.compute_corpus_stats(table(spark, [], SCHEMA)), WEIGHTS
    )
    assert mixing.count_sampled_words(plan).collect() == []
