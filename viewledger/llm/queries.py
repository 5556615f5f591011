"""Queries that run each operator with production settings on a corpus directory.

The directory contains the `documents`, `labels`, `benchmark`, `pages` and `embeddings` tables, each
stored as `<name>.parquet`. Large operator outputs are summarized as counts and digests.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    md5,
    sha2,
    transform,
)

from viewledger.llm.decontamination import find_contamination
from viewledger.llm.frames import store
from viewledger.llm.html_text.examples import example_pages
from viewledger.llm.html_text.extraction import extract_main_text, train_block_tree
from viewledger.llm.line_dedup import dedup_lines
from viewledger.llm.mixing import (
    MixPlan,
    compute_corpus_stats,
    mix_sources,
    count_sampled_words,
)
from viewledger.llm.neighbours import nearest_neighbours
from viewledger.llm.pii import detect_pii
from viewledger.llm.sharding import shard_documents
from viewledger.llm.simhash import near_duplicate_groups
from viewledger.llm.suffix_dedup.removal import remove_duplicate_substrings
from viewledger.llm.toxicity.model import ToxicityModel
from viewledger.llm.toxicity.scoring import score_toxicity, train_toxicity_model

NUM_SHARDS = 40
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
"""Mixing weights, assigned cyclically to the sources in name order."""

_RECORD_OVERHEAD = 16
_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of a deterministic 20% of the documents."""
    return train_toxicity_model(docs, labels.filter(~_is_held_out()))


def weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix using `SOURCE_WEIGHTS`, with at most three epochs per source."""
    corpus_stats = compute_corpus_stats(docs)
    weights = dict(zip(corpus_stats.sizes, cycle(SOURCE_WEIGHTS)))
    return mix_sources(corpus_stats, weights, share=1.0, max_epochs=3)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"), max_edits=1)
    n_removed = array_size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", "text", "n_lines", n_removed, "removed_lines")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component.

    Fingerprints are connected when their Hamming distance is at most 4.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's record size, checksum, shard and slot, co-locating identical texts.

    `law` names the balance constraint: shard row counts differ by at most one. `grown_shard` is
    null because adding a shard would also move documents between the existing shards.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        md5("text").alias("digest"),
    )
    return shard_documents(store(records), NUM_SHARDS, link_by="digest").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, held_out_model(docs, labels)).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "toxic_spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes from each document.

    Returns removal counts and a digest of the remaining bytes.
    """
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    tree = train_block_tree(example_pages(spark))
    pages = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document by the weighted mix."""
    sampled = count_sampled_words(
        weighted_mix(read_table(spark, data_dir, "documents"))
    )
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the four main PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            array_size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in _COUNTED_PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*_COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all vectors for each `vec_id` divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
