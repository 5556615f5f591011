import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import random_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = random_text("item", 20)


def write_corpus(spark, corpus_dir, rows, labels):
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    docs = with_conflicting_columns(docs, "score", "row", "hits", "size", "a.b")
    docs.coalesce(2).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark = table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of documents 0 to 199 (20% with a synthetic insult) plus edge cases."""
    texts = {
        n: random_text(n, 60) + " grobnik, grobnik" * (n % 5 == 0) for n in range(200)
    }
    texts |= {
        300: texts[1],
        301: f"{random_text(301, 50)} {BENCHMARK_TEXT}",
        302: None,
        303: "",
    }
    texts |= {
        304: random_text(304, 30_000),
        305: random_text(304, 30_000) + " more",
        None: random_text("no id", 40),
    }
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[2]], labels
    )


def count_text_shuffles(df, capsys):
    """Count shuffles of the `text` column in the physical plan, with auto-broadcast disabled."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.explain("formatted")
    finally:
        conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return len(re.findall(r"\) Exchange\nInput.*\btext#", capsys.readouterr().out))


def test_each_stage_produces_expected_rows_and_preserves_columns(
    spark, corpus, tmp_path, capsys
):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    schema = docs.dtypes
    id_counts = {}
    word_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        result = stage(spark, docs, corpus)
        assert count_text_shuffles(result, capsys) <= 1
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = docs.collect()
        assert {row[5:10] for row in rows} == {("mine",) * 5}
        id_counts[name] = Counter(row.doc_id for row in rows)
        word_counts[name] = sum(len((row.text or "").split()) for row in rows)

    non_toxic_ids = Counter(
        [n for n in range(200) if n % 5] + [*range(300, 306), None, 2]
    )
    assert id_counts["toxicity"] == non_toxic_ids
    assert id_counts["near_duplicates"] == non_toxic_ids - Counter([2, 300, 303, 305])
    assert id_counts["decontamination"] == id_counts["near_duplicates"] - Counter([301])
    assert word_counts["mixing"] == pytest.approx(word_counts["decontamination"], abs=2)
    assert max(id_counts["mixing"].values()) == 3
    assert id_counts["sharding"] == id_counts["mixing"]
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
