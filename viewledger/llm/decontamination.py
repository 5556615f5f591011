"""Detection and removal of benchmark contamination in training documents.

See Brown et al., "Language models are few-shot learners", 2020, appendix C.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_size,
    col,
    concat_ws,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
)

from viewledger.llm.batches import chunked, map_texts
from viewledger.llm.frames import (
    unique_column_name,
    store,
    with_struct_fields,
    with_offsets,
)
from viewledger.llm.spans import replace_spans, merge_spans
from viewledger.llm.words import HashIndex, SpanHasher, TokenizedTexts, ascii_alphabet
from viewledger.sources.scratch import delete_materialized

_RANGES_SCHEMA = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = f"struct<n_words: long, words: {_RANGES_SCHEMA}, spans: {_RANGES_SCHEMA}, item_ids: array<string>>"


class _NgramIndex(NamedTuple):
    """An n-gram index over a batch of benchmark items, about eight times the size of the items."""

    alphabet: np.ndarray
    lengths: list[int]
    """The distinct n-gram lengths, in words."""
    index: tuple[np.ndarray, np.ndarray]
    """The backing arrays of a `HashIndex` over all n-grams."""
    places: np.ndarray
    """Each n-gram's item index and its start and end offsets in that item, sorted by hash."""
    items: list[tuple[str | None, str]]
    """Each item's ID and normalized text."""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate documents with every `window_words`-word n-gram shared with a benchmark `text`.

    A shorter item counts as one n-gram, and an item with no words matches nothing. Words are runs
    of ASCII letters (case-insensitive), digits and non-ASCII characters. Every hash match is
    verified word by word. N-grams are broadcast in batches of about `broadcast_bytes` of items; a
    larger benchmark requires one materialized pass over the documents per batch.

    Adds `n_words`, `n_hit` (words covered by any match), `hit_spans` (code points, end exclusive)
    and `item_ids` (distinct, sorted strings). Null and empty texts have no words. Items with a null
    ID match but are not listed. Each row is evaluated independently and in full, including
    duplicates. Empty input gives empty output, and an empty benchmark matches nothing. Other
    columns are preserved unless an added column has the same name.
    """
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_matches(docs, hits_col, benchmark, window_words, broadcast_bytes)
    hits = col(hits_col)
    matched_word_count = aggregate(
        merge_spans(flatten(hits["words"])),
        lit(0),
        lambda acc, span: acc + span.end - span.start,
    )
    contamination = struct(
        hits[0]["n_words"].alias("n_words"),
        matched_word_count.cast("long").alias("n_hit"),
        merge_spans(flatten(hits["spans"])).alias("hit_spans"),
        sort_array(array_distinct(flatten(hits["item_ids"]))).alias("item_ids"),
    )
    return with_struct_fields(scanned_df, contamination).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, leaving the rest unchanged."""
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_matches(docs, hits_col, benchmark, window_words, broadcast_bytes)
    return scanned_df.filter(array_size(flatten(col(hits_col)["spans"])) == 0).drop(
        hits_col
    )


def remove_contaminated_spans(annotated_df: DataFrame) -> DataFrame:
    """Remove `hit_spans` from `text` in the output of `find_contamination`, keeping all rows."""
    return annotated_df.withColumn(
        "text", replace_spans(col("text"), col("hit_spans"), "")
    )


def _with_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_words: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Add an array column with one match result per benchmark batch."""
    if min(window_words, broadcast_bytes) < 1:
        raise ValueError("window_words and broadcast_bytes must be positive")
    scanned_df = docs.withColumn(output_col, array().cast(f"array<{_MATCHES_SCHEMA}>"))
    materialized_dfs = []
    for batch_idx, items in enumerate(_parts(benchmark, broadcast_bytes)):
        if batch_idx:
            scanned_df = store(scanned_df)
            delete_materialized(*materialized_dfs)
            materialized_dfs = [scanned_df]
        hits = _build_match_column(docs, _build_ngram_index(items, window_words))
        scanned_df = scanned_df.withColumn(output_col, array_append(output_col, hits))
    return scanned_df


def _parts(
    benchmark: DataFrame, batch_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield one or more batches of items. A batch exceeds `batch_bytes` by at most its last item."""
    size = octet_length(concat_ws(" ", "item_id", "text")).alias("size")
    items_df = benchmark.select(col("item_id").cast("string"), "text", size).filter(
        "text != ''"
    )
    (total_bytes,) = items_df.agg(F.sum("size")).first()
    batches = [items_df]
    if (total_bytes or 0) > batch_bytes:
        offsets_df = store(
            with_offsets(items_df.distinct(), [], ["item_id", "text"], size="size")
        )
        starts = range(0, total_bytes, batch_bytes)
        batches = [
            offsets_df.filter(col("offset").between(start, start + batch_bytes - 1))
            for start in starts
        ]
    for batch_df in batches:
        yield batch_df.select("item_id", "text").collect()


def _build_ngram_index(
    items: list[tuple[str | None, str]], window_words: int
) -> _NgramIndex:
    alphabet = ascii_alphabet()
    lengths = set()
    normalized_items = []
    hashes = [np.empty(0, np.uint64)]
    locations = [np.empty((0, 3), np.int32)]
    for chunk in chunked(items, lambda item: len(item[1])):
        tokens = TokenizedTexts([text for _, text in chunk], alphabet)
        ngram_hasher = SpanHasher(tokens.hash(tokens.starts, tokens.ends))
        char_offsets = np.append(0, np.cumsum(tokens.ends - tokens.starts + 1))
        for (item_id, _), first, end in zip(
            chunk, tokens.firsts, tokens.firsts[1:], strict=False
        ):
            if length := int(min(window_words, end - first)):
                starts = np.arange(first, end - length + 1)
                span = [
                    char_offsets[starts],
                    char_offsets[starts + length] - 1,
                ] - char_offsets[first]
                item_indices = np.full(len(starts), len(normalized_items))
                lengths.add(length)
                hashes.append(ngram_hasher(starts, starts + length))
                locations.append(
                    np.column_stack([item_indices, *span]).astype(np.int32)
                )
                normalized_items.append((item_id, tokens.spell(first, end)))
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    index = HashIndex(hashes[order])
    locations = np.concatenate(locations)[order]
    return _NgramIndex(
        alphabet,
        sorted(lengths),
        (index.hashes, index.slots),
        locations,
        normalized_items,
    )


def _build_match_column(docs: DataFrame, windows: _NgramIndex) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(windows))
    return map_texts(
        "text",
        lambda texts: _match_texts(texts, _NgramIndex(*broadcast_index.value)),
        _MATCHES_SCHEMA,
    )


def _match_texts(texts: list[str], windows: _NgramIndex) -> list[dict]:
    tokens = TokenizedTexts(texts, windows.alphabet)
    results = [
        {"n_words": count, "words": [], "spans": [], "item_ids": []}
        for count in np.diff(tokens.firsts).tolist()
    ]
    for text_idx, matches in groupby(
        sorted(_find_occurrences(tokens, windows)), lambda match: match[0]
    ):
        word_ranges, item_ids, text_offset = [], set(), tokens.origins[text_idx]
        for _, start, end, matched_ids in matches:
            item_ids |= matched_ids
            if word_ranges and start <= word_ranges[-1][1]:
                word_ranges[-1] = (word_ranges[-1][0], max(word_ranges[-1][1], end))
            else:
                word_ranges.append((start, end))
        spans = [
            (tokens.starts[a] - text_offset, tokens.ends[b - 1] - text_offset)
            for a, b in word_ranges
        ]
        results[text_idx] |= {
            "words": word_ranges,
            "spans": spans,
            "item_ids": list(item_ids - {None}),
        }
    return results


def _find_occurrences(
    tokens: TokenizedTexts, windows: _NgramIndex
) -> Iterator[tuple[int, int, int, set]]:
    """Yield (text index, start word, end word, item IDs) for each verified n-gram match."""
    ngram_hasher = SpanHasher(tokens.hash(tokens.starts, tokens.ends))
    index = HashIndex(*windows.index)
    ids_by_ngram = {}
    for length in windows.lengths:
        starts, hash_indices = index.find(
            ngram_hasher(slice(None, -length), slice(length, None))
        )
        candidates = np.column_stack([starts, hash_indices, tokens.text_of(starts)])
        for start, hash_idx, text_idx in candidates.tolist():
            end = start + length
            if (ngram := tokens.spell(start, end)) not in ids_by_ngram:
                ids_by_ngram[ngram] = _matching_item_ids(ngram, hash_idx, windows)
            if ids_by_ngram[ngram] and end <= tokens.firsts[text_idx + 1]:
                yield text_idx, start, end, ids_by_ngram[ngram]


def _matching_item_ids(
    ngram: str, first_idx: int, windows: _NgramIndex
) -> set[str | None]:
    """Return the IDs of items containing `ngram`, comparing text to rule out hash collisions."""
    hashes, items = windows.index[0], windows.items
    candidates = slice(
        first_idx, np.searchsorted(hashes, hashes[first_idx], side="right")
    )
    locations = windows.places[candidates].tolist()
    return {
        items[idx][0]
        for idx, start, end in locations
        if items[idx][1][start:end] == ngram
    }
