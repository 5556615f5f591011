"""Integration tests for the queries against the sample corpus."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import cycle

import duckdb
import numpy as np
import pytest

from tests.llm import test_simhash, test_suffix_dedup
from viewledger.llm import queries, queries_sql


def documents(spark, corpus_dir):
    return dict(
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_toxicity_recall_and_false_positive_rate_on_held_out_split(spark, large_crawl):
    labels = queries.read_table(spark, large_crawl, "labels")
    rows = queries.toxicity_scores(spark, large_crawl).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    toxic, non_toxic = (
        [r.predicted for r in rows if r.held_out and r.toxic == y] for y in (1, 0)
    )
    assert sum(toxic) >= 0.9 * len(toxic)
    assert sum(non_toxic) <= 0.01 * len(non_toxic)


def test_page_texts_match_article_content(spark, medium_crawl):
    pages = queries.read_table(spark, medium_crawl, "pages")
    for row in queries.page_texts(spark, medium_crawl).join(pages, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        lines = filter(
            None, (" ".join(html.unescape(block).split()) for block in blocks)
        )
        assert (row.text, row.n_chars) == ("\n".join(lines), len(row.text))


def test_shard_layout_reports_record_sizes_and_checksums(spark, small_crawl):
    texts = documents(spark, small_crawl)
    rows = queries.shard_layout(spark, small_crawl).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(queries.NUM_SHARDS))


def test_personal_data_digests_cover_counted_pii_types(spark, small_crawl):
    rows = queries.personal_data(spark, small_crawl).collect()
    assert any(row.n_email for row in rows)
    for row in rows:
        counted_spans = row.spans.split(",")[
            : row.n_email + row.n_ip + row.n_card + row.n_phone
        ]
        assert row.base_sha256 == sha256(",".join(counted_spans))


def test_benchmark_overlap_detects_verbatim_items(spark, medium_crawl):
    texts = documents(spark, medium_crawl)
    items = queries.read_table(spark, medium_crawl, "benchmark").collect()
    rows = queries.benchmark_overlap(spark, medium_crawl).collect()
    assert any(row.contaminated for row in rows)
    for row in rows:
        assert row.contaminated or not any(
            item.text in texts[row.doc_id] for item in items
        )
        assert row.contaminated == (row.items_sha256 != sha256(""))


def test_benchmark_overlap_matches_reference_sql(spark, medium_crawl):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_crawl}/{name}.parquet'"
            )
        expected = connection.sql(queries_sql.BENCHMARK_OVERLAP)
        result = queries.benchmark_overlap(spark, medium_crawl)
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())


def test_line_dedup_matches_unpruned_deletion_neighbourhood(spark, small_crawl):
    seen, expected = set(), {}
    for doc_id, text in sorted(documents(spark, small_crawl).items()):
        retained_lines = []
        for line in text.split("\n"):
            deletions = [
                (i, i + width) for width in (0, 1) for i in range(len(line) + 1 - width)
            ]
            variants = {
                hash((line[:start], line[end:]))
                for start, end in deletions
                if line.strip()
            }
            retained_lines += [line] * seen.isdisjoint(variants)
            seen |= variants
        expected[doc_id] = "\n".join(retained_lines)
    result = queries.deduplicated_lines(spark, small_crawl)
    assert dict(result.select("doc_id", "text").collect()) == expected


def test_near_duplicates_match_brute_force(spark, small_crawl):
    expected = test_simhash.brute_force_duplicate_groups(
        list(documents(spark, small_crawl).items())
    )
    result = queries.near_duplicates(spark, small_crawl).collect()
    assert sorted(result) == sorted(
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in expected
    )


def test_repeated_passages_match_brute_force(spark, medium_crawl):
    expected = test_suffix_dedup.brute_force_substring_dedup(
        list(documents(spark, medium_crawl).items()), 100
    )
    assert sorted(queries.repeated_passages(spark, medium_crawl).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, num_spans, retained_bytes in expected
    )


def test_source_mix_is_proportional_to_weights(spark, medium_crawl):
    rows = queries.source_mix(spark, medium_crawl).collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    weights = dict(zip(sorted(sampled_words), cycle(queries.SOURCE_WEIGHTS)))
    uncapped_sources = {row.source for row in rows if row.target < 3 * row.source_size}
    assert (
        np.ptp([sampled_words[source] / weights[source] for source in uncapped_sources])
        <= 1
    )
    assert sampled_words.total() == pytest.approx(
        sum(row.size for row in rows), abs=len(sampled_words) / 2
    )


def test_embedding_neighbours_meet_recall_target(spark, large_crawl):
    vectors = (
        queries.read_table(spark, large_crawl, "embeddings").sort("vec_id").collect()
    )
    points = np.array([row.embedding for row in vectors])
    result = queries.embedding_neighbours(spark, large_crawl)
    actual = set(result.select("query_id", "vec_id").collect())
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(points), 100)
        for vec_id in np.argsort(np.linalg.norm(points - points[query_id], axis=1))[
            1:11
        ]
    }
    assert len(actual & expected) >= 0.95 * len(expected)
