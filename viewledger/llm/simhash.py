"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007, and Pagh,
"Locality-sensitive hashing without false negatives", 2016.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    posexplode,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from viewledger.llm.batches import CHUNK_SIZE, map_texts
from viewledger.llm.frames import (
    DOCUMENT,
    DOCUMENT_KEY,
    hint_shuffle_hash,
    document_key,
    first_row_per_key,
    unique_column_name,
    row_key,
    store,
)
from viewledger.operators.graphs.components import connected_components
from viewledger.sources.scratch import delete_materialized

_SEED = 42
_BUCKET_KEY = ["mask", "bits"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, bucket_rows: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Fingerprints within Hamming distance `max_bits` are grouped transitively, with no false
    negatives. Fingerprints are deduplicated before the search, and buckets with more than
    `bucket_rows` rows are split again.

    Null or blank text has fingerprint 0, which is matched like any other. Duplicate input rows are
    preserved. A null id belongs to a component but is never chosen as its representative. Other
    columns are ignored. Texts are hashed without truncation, and empty input gives empty output.
    """
    members = _assign_components(docs, shingle_words, max_bits, bucket_rows)
    return members.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, bucket_rows: int = 4096
) -> DataFrame:
    """Keep the row with the minimum id in each group found by `near_duplicate_groups`.

    Ties are broken by a hash. All input columns are preserved, regardless of their names.
    """
    key = unique_column_name(docs, "document")
    members = _assign_components(docs, shingle_words, max_bits, bucket_rows)
    canonical_keys = members.select(
        struct("first.doc", "first.tie").alias(key)
    ).distinct()
    keyed = docs.withColumn(key, struct(*document_key()).cast(DOCUMENT_KEY))
    return first_row_per_key(
        keyed.join(hint_shuffle_hash(canonical_keys), key), key, row_key()
    ).drop(key)


def fingerprint(texts: Column | str, shingle_words: int = 4) -> Column:
    """Compute each text's 64-bit SimHash fingerprint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is tokenized on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle.
    """
    return map_texts(
        texts, lambda chunk: [_simhash(text, shingle_words) for text in chunk], "long"
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, CHUNK_SIZE - 1), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return np.packbits(votes > 0).view("<i8").item()


def covering_masks(max_bits: int, fixed_mask: int = 0) -> list[int]:
    """Build masks such that any `max_bits` bits outside `fixed_mask` are all unset in some mask.

    Each free bit is assigned a non-zero binary vector of length `max_bits + 1`. The mask for a
    vector includes the bits whose vectors are not orthogonal to it. Coverage holds because, for any
    `max_bits` vectors, some vector is orthogonal to all of them. Every mask includes `fixed_mask`
    and about half of the free bits. Masks are signed 64-bit integers.
    """
    vectors = range(1, 2 ** (max_bits + 1))
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]

    def build_mask(vector: int) -> int:
        mask = fixed_mask % 2**64
        for index, bit in enumerate(free_bits):
            mask |= (vectors[index % len(vectors)] & vector).bit_count() % 2 << bit
        return mask - (mask >> 63 << 64)

    return [build_mask(vector) for vector in vectors]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_bits: int, bucket_rows: int
) -> DataFrame:
    """Return each row's id and fingerprint, and the key and id of its component's `first` document."""
    if shingle_words < 1 or not 0 <= max_bits <= 7:
        raise ValueError("Need shingle_words >= 1 and max_bits from 0 to 7")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = store(docs.select("doc_id", *document_key(), fingerprint_col))
    first_doc = F.min(struct(*DOCUMENT, "doc_id")).alias("first")
    distinct = store(fingerprints.groupBy("fingerprint").agg(first_doc))
    labels = connected_components(
        _build_similarity_edges(distinct.select("fingerprint"), max_bits, bucket_rows)
    )
    linked = store(
        distinct.join(labels.toDF("fingerprint", "component"), "fingerprint")
    )
    canonical_docs = store(
        linked.groupBy("component").agg(F.min("first").alias("reached"))
    )
    canonical_lookup = linked.join(canonical_docs, "component").select(
        "fingerprint", "reached"
    )
    groups = store(
        distinct.join(canonical_lookup, "fingerprint", "left").select(
            "fingerprint", coalesce("reached", "first").alias("first")
        )
    )
    delete_materialized(distinct, linked, canonical_docs)
    return fingerprints.join(groups, "fingerprint")


def _build_similarity_edges(
    fingerprints: DataFrame, max_bits: int, bucket_rows: int
) -> DataFrame:
    """Build edges between distinct fingerprints with the same components as an all-pairs search.

    Near-duplicates can skew bucket sizes, so oversized buckets are split with covering masks over
    their unmasked bits. About 16 bits remain free after that, which bounds the size of the
    resulting buckets for any input.
    """
    masks = covering_masks(max_bits)
    tables = fingerprints.select(
        "fingerprint", posexplode(_long_array_literal(masks)).alias("table", "mask")
    )
    masked_bits = col("fingerprint").bitwiseAND(col("mask")).alias("bits")
    keyed = tables.select("*", masked_bits)
    bucket_sizes = store(keyed.groupBy(*_BUCKET_KEY).count().filter(col("count") > 1))
    refined_masks = array(
        *(_long_array_literal(covering_masks(max_bits, mask)) for mask in masks)
    )
    selected_masks = when(
        col("count") > bucket_rows, get(refined_masks, "table")
    ).otherwise(array("mask"))
    buckets = (
        keyed.join(bucket_sizes, _BUCKET_KEY)
        .select("fingerprint", explode(selected_masks).alias("mask"))
        .select("fingerprint", "mask", masked_bits)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return buckets.mapInArrow(
        partial(_link_buckets, max_bits=max_bits), "a long, b long"
    )


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _link_buckets(
    batches: Iterable[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket, given batches sorted by bucket key.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([buffered, np.column_stack(batch.columns)])
        in_last_bucket = (rows[:, 1:] == rows[-1:, 1:]).all(axis=1)
        buffered = rows[in_last_bucket]
        yield _spanning_edges(rows[~in_last_bucket], max_bits)
    yield _spanning_edges(buffered, max_bits)


def _spanning_edges(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Link each matched fingerprint to its component root, without materializing all matching pairs."""
    fingerprints = rows[:, 0].astype(np.uint64)
    nodes, node_ids = np.unique(rows[:, 0], return_inverse=True)
    is_bucket_start = (rows[:, 1:] != np.roll(rows[:, 1:], 1, axis=0)).any(axis=1)
    bucket_ids = np.append(np.cumsum(is_bucket_start), -1)
    roots = np.arange(len(nodes))
    left, step = np.arange(len(rows)), 1
    while len(left := left[bucket_ids[left] == bucket_ids[left + step]]):
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + step]) <= max_bits
        ]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + step])
        step += 1
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each (`left`, `right`) pair using union-find and return every node's root."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
