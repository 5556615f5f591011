"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Every output shard samples its slot
count per source, a pseudorandom permutation maps each source's draws to block numbers, and the
blocks are joined to their slots. Words are delimited by ASCII whitespace.
"""

from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from viewledger.llm.batches import map_texts, mix64
from viewledger.llm.frames import (
    hint_shuffle_hash,
    unique_column_name,
    join_by_row_key,
    with_duplicate_index,
    row_key,
    store,
    with_offsets,
)
from viewledger.operators.ranking import drop_exact_duplicates
from viewledger.sources.files import create_literal_df

MAX_SOURCES = 100_000
"""Limits the data that is collected and broadcast, which has one row per source."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_SCHEMA = "source string, source_no int, source_size long, target double"
_SLOT_SCHEMA = (
    "shard long, slot long, source_no int, epoch long, block long, length long"
)
_FEISTEL_ROUNDS = 6

type Source = str | None


class CorpusStats(NamedTuple):
    """Document and source word counts used to plan a mix."""

    documents: DataFrame
    """One row per input row, with columns `row` (the row key), `copy`, `source` and `size`."""
    sizes: dict[Source, int]
    """Word count per source, ordered by source name in code point order, nulls last."""


class MixPlan(NamedTuple):
    """The assignment of document word ranges to output shards and slots."""

    documents: DataFrame
    """The corpus documents with their source's `source_size` and `target`."""
    pieces: DataFrame
    """Ranges of `n_words` words from a document's `first_word`, each placed at word `position` in a
    `shard` and `slot`. `epoch` is the number of full passes already made over the source."""


def compute_corpus_stats(docs: DataFrame) -> CorpusStats:
    """Count the words in each document and source.

    Null or empty text has no words and is never sampled. A null source is treated as its own source.
    Duplicate rows and rows with a null id each count as a document, and long text can span any
    number of blocks. Other columns, regardless of name, are only used to distinguish rows. Empty
    input gives an empty mix.
    """
    word_count = map_texts(
        "text", lambda texts: [len(text.encode().split()) for text in texts], "long"
    )
    doc_sizes = docs.select(
        row_key().alias("row"), col("source").cast("string"), word_count.alias("size")
    )
    documents = store(with_duplicate_index(doc_sizes))
    totals = (
        documents.groupBy("source").agg(F.sum("size")).sort(asc_nulls_last("source"))
    )
    sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    return CorpusStats(documents, sizes)


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate `total_words` by weight, capping each source at `max_epochs` passes.

    Any excess is redistributed to the other sources. Sources without a weight get a target of zero.
    If every weighted source hits its cap, the mix falls short of `total_words`.
    """
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(total_words)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        uncapped_target = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def mix_sources(
    corpus: CorpusStats,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, in shards of `shard_blocks` slots.

    Each source contributes its target, rounded to a whole word. Blocks are sampled without
    replacement within each epoch. Only a source's final block and its last draw can be partial.
    The result is deterministic.
    """
    if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and the other settings must be positive"
        )
    spark = corpus.documents.sparkSession
    sizes = corpus.sizes
    targets = capped_targets(
        sizes, weights, Fraction(share) * sum(sizes.values()), max_epochs
    )
    source_rows = [
        (name, source_no, sizes[name], float(targets[name]))
        for source_no, name in enumerate(sizes)
    ]
    sources = create_literal_df(spark, StructType.fromDDL(_SOURCE_SCHEMA), source_rows)
    join_condition = corpus.documents["source"].eqNullSafe(sources["source"])
    documents = corpus.documents.join(broadcast(sources), join_condition).drop(
        sources["source"]
    )
    quotas = [round(target) for target in targets.values()]
    slots = _sample_slots(
        spark, list(sizes.values()), quotas, block_words, shard_blocks, seed
    )

    block_start = col("block") * block_words
    doc_offset = col("offset")
    overlap_start = greatest(block_start, doc_offset)
    overlap_end = least(block_start + col("length"), doc_offset + col("size"))
    block_ids = expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    pieces = (
        with_offsets(
            documents.filter("size > 0"), ["source_no"], ["row", "copy"], size="size"
        )
        .withColumn("block", explode(block_ids))
        .join(hint_shuffle_hash(slots), ["source_no", "block"])
        .filter(overlap_start < overlap_end)
        .withColumns(
            {
                "position": overlap_start - block_start,
                "first_word": overlap_start - doc_offset,
                "n_words": overlap_end - overlap_start,
            }
        )
        .select(
            "shard", "slot", "position", "epoch", "row", "copy", "first_word", "n_words"
        )
    )
    return MixPlan(documents.drop("source_no"), pieces)


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each document's id, source, sizes and sampled word count (`taken`, with repeats)."""
    sampled_counts = plan.pieces.groupBy("row", "copy").agg(
        F.sum("n_words").alias("taken")
    )
    docs_with_counts = plan.documents.join(
        sampled_counts, ["row", "copy"], "left"
    ).fillna({"taken": 0})
    return docs_with_counts.select(
        "row.doc_id", "source", "size", "source_size", "target", "taken"
    )


def mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as rows of `docs`, one for each epoch in which a document is sampled.

    Fully sampled text is unchanged; partially sampled text is reduced to the sampled words. All
    other columns are preserved.
    """
    ranges_col = unique_column_name(docs, "parts")
    words_col = unique_column_name(docs, "words")
    samples = plan.pieces.groupBy("row", "copy", "epoch").agg(
        sort_array(collect_list(struct("first_word", "n_words"))).alias("parts"),
        F.sum("n_words").alias("taken"),
    )
    partial_ranges = when(col("taken") < col("size"), col("parts")).alias(ranges_col)
    samples = samples.join(plan.documents, ["row", "copy"]).select(
        "row", partial_ranges
    )
    words = when(
        col(ranges_col).isNotNull(), regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    )
    word_slices = transform(
        ranges_col, lambda part: F.slice(words_col, part.first_word + 1, part.n_words)
    )
    sampled_text = when(isnull(words_col), col("text")).otherwise(
        array_join(flatten(word_slices), " ")
    )
    sampled_docs = join_by_row_key(docs, samples).withColumn(words_col, words)
    return sampled_docs.withColumn("text", sampled_text).drop(ranges_col, words_col)


def packed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as packed training blocks, with a `words` array per `shard` and `slot`."""
    piece = struct("shard", "slot", "position", "first_word", "n_words")
    pieces = plan.pieces.groupBy("row", "copy").agg(collect_list(piece).alias("pieces"))
    texts = drop_exact_duplicates(docs.select(row_key().alias("row"), "text"), ["row"])
    word_slice = F.slice("words", col("first_word") + 1, col("n_words")).alias("words")
    sorted_slices = sort_array(collect_list(struct("position", word_slice)))
    return (
        texts.join(pieces, "row")
        .select(
            "pieces", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
        )
        .select("words", inline("pieces"))
        .groupBy("shard", "slot")
        .agg(flatten(sorted_slices["words"]).alias("words"))
    )


def _sample_slots(
    spark: SparkSession,
    source_sizes: list[int],
    word_quotas: list[int],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a block and its `length` to every slot. Each shard is computed independently."""
    sizes = np.array(source_sizes, np.int64).clip(1)
    quotas = np.array(word_quotas, np.int64)
    blocks_per_epoch = -(-sizes // block_words)
    totals = quotas // sizes * blocks_per_epoch - (-(quotas % sizes) // block_words)
    n_shards = -(-int(totals.sum()) // shard_blocks)

    def sample_shard(shard: int) -> pa.RecordBatch:
        offsets, counts = shard_counts(totals, shard, shard_blocks, seed)
        source = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        draw_indexes = (
            np.arange(len(source)) + (offsets - np.cumsum(counts) + counts)[source]
        )
        epoch, index = np.divmod(draw_indexes, blocks_per_epoch[source])
        size = sizes[source]
        word_offset = epoch * sizes[source] + index * block_words
        is_full = index < size // block_words
        keys = mix64(
            mix64(source.astype(np.uint64) + np.uint64(seed << 32))
            + epoch.astype(np.uint64)
        )
        block = index.copy()
        block[is_full] = permute(
            index[is_full], size[is_full] // block_words, keys[is_full]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([seed, shard]).permutation(len(source)),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(quotas[source] - word_offset, block_words),
            }
        )

    def sample_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(sample_shard, batch["id"].to_pylist())

    return spark.range(n_shards).mapInArrow(sample_shards, _SLOT_SCHEMA)


def shard_counts(
    totals: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for all preceding shards combined and for this shard.

    Bisects the shard range until one shard remains. The left half's slots are sampled from a
    multinomial over the sources' blocks, resampling when a source is exhausted, and the right half
    gets the remainder. Every shard replays the same draws, so the counts sum exactly to `totals`.
    """
    offsets, counts = np.zeros_like(totals), totals
    low = 0
    high = -(-int(totals.sum()) // shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = np.zeros_like(counts)
        while unfilled_slots := (middle - low) * shard_blocks - left_counts.sum():
            remaining = counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(unfilled_slots, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` defined by its key.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range
    (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        left, right = np.divmod(values[pending], np.uint64(1) << bits)
        for round_no in range(1, _FEISTEL_ROUNDS + 1):
            round_hash = mix64(mix64(keys[pending] + np.uint64(round_no)) + right)
            left, right = right, left ^ round_hash >> (np.uint64(64) - bits)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
