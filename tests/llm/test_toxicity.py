"""Tests for toxicity scoring. All insults are synthetic words."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import random_text, table, with_conflicting_columns
from viewledger.llm.toxicity.chain import marginals
from viewledger.llm.toxicity.model import _hash_features, fit, judge
from viewledger.llm.toxicity.scoring import (
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from viewledger.llm.words import TokenizedTexts

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Grobnik", "blarg head", *(f"фыркач{suffix}" for suffix in "аеиоуыя")]


def document(doc_id):
    rng = random.Random(doc_id)
    words = random_text(doc_id, 20 + doc_id % 90).split()
    for _ in range(3 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *map(document, range(500)),
        document(5),
        (None, "text"),
        (600, None),
        (601, ""),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (None, 1),
        (1, None),
        (600, 1),
        (601, 0),
    ]
    return train_toxicity_model(
        table(spark, docs), table(spark, labels * 2, LABEL_SCHEMA), 200
    )


def test_marginals_match_brute_force_enumeration():
    emissions = np.random.default_rng(0).normal(size=11) * 2
    transition_weight = 1.3
    is_start = np.isin(range(11), [0, 1, 7])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    pair_indicators = (
        np.array([[a * b for a, b in pairwise(tags)] for tags in tag_sequences])
        * ~is_start[1:]
    )
    potentials = np.exp(
        tag_sequences @ emissions + transition_weight * pair_indicators.sum(axis=1)
    )
    unary_marginals, pair_marginals = marginals(emissions, transition_weight, is_start)
    assert unary_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pair_marginals == pytest.approx(
        [*(potentials @ pair_indicators / potentials.sum()), 0]
    )


def test_classifies_held_out_documents(spark, model):
    scored = score_toxicity(
        table(spark, map(document, range(1000, 1300))), model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored)


def test_inflected_stem_common_to_all_texts_is_not_selected_as_feature():
    common_words = " ".join(f"common{suffix}" for suffix in "abcdefghijkl")
    texts = [f"{document(n)[1]} {common_words}" for n in range(200)]
    model = fit(texts, [n % 5 == 0 for n in range(200)], [1] * 200)
    common_features = _hash_features(
        TokenizedTexts([common_words], model.alphabet)
    ).ravel()
    assert len(model.tagger.features.find(common_features)[0]) == 0


def test_benign_words_in_heavily_duplicated_toxic_text_are_not_flagged():
    rare_words = " ".join(f"{letter}rare" for letter in "bcdfghj")
    near_duplicates = [f"{document(0)[1]} {rare_words} edition {n}" for n in range(60)]
    texts = [document(n)[1] for n in range(300)] + near_duplicates
    model = fit(texts, [n % 5 == 0 or n >= 300 for n in range(360)], [1] * 360)
    ((score, spans),) = judge([f"{document(1)[1]} {rare_words} edition"], model)
    assert score < 0.5 and spans == []


def test_span_detection_handles_edge_cases_and_very_long_text(spark, model):
    toxic_text = "😀 BLARG, head! kalo ФЫРКАЧЮ"
    rows = [
        (1, toxic_text),
        (1, toxic_text),
        (None, f"{random_text(1, 60_000)} {toxic_text}"),
    ]
    rows += [(2, None), (3, ""), (4, "?")]
    docs = with_conflicting_columns(table(spark, rows).coalesce(1), "score", "record")
    scored = score_toxicity(docs, model).collect()
    for row in scored[:3]:
        flagged_phrases = [row.text[start:end] for start, end in row.toxic_spans]
        assert flagged_phrases == ["BLARG, head", "ФЫРКАЧЮ"]
    assert [(row.score, row.toxic_spans, row.record) for row in scored[3:]] == [
        (0, [], "mine")
    ] * 3
    assert drop_toxic(docs.filter("doc_id > 0"), model).collect() == docs.collect()[3:]


def test_empty_tables(spark, model):
    docs = table(spark, [document(5)])
    untrained_model = train_toxicity_model(docs, table(spark, [], LABEL_SCHEMA))
    assert 0 < score_toxicity(docs, untrained_model).first().score < 0.5
    assert score_toxicity(table(spark, []), model).collect() == []
