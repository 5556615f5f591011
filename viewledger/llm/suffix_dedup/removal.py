"""Remove duplicate substrings from documents, keeping the first occurrence.

See Lee et al., "Deduplicating training data makes language models better", 2022.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    substring,
)

from viewledger.llm.frames import (
    DOCUMENT,
    hint_shuffle_hash,
    document_key,
    unique_column_name,
    join_by_document_key,
    store,
)
from viewledger.llm.spans import replace_spans
from viewledger.llm.suffix_dedup.doubling import find_duplicate_windows
from viewledger.llm.suffix_dedup.pieces import split_into_pieces
from viewledger.operators.joins import union_all
from viewledger.sources.scratch import delete_materialized

_FRAGMENT_KEY = [*DOCUMENT, "origin"]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_shares: Sequence[float] = (0.32, 0.9),
    seed_bytes: int = 16,
) -> DataFrame:
    """Remove every byte covered by a window of `min_bytes` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same text.
    Windows may overlap, never cross documents, and are compared against the original input.

    Ranking every suffix would shuffle one row per byte in each pass, so the text is prefiltered
    once per value in `anchor_shares` (anchor length as a fraction of window length). This only
    affects performance: with no values, prefix doubling ranks all suffixes for the same result.

    Adds `n_bytes`, `removed_spans` (maximal byte ranges, end exclusive) and `kept` (the remaining
    bytes). `kept` is binary because a span may end inside a multi-byte character. Null text is
    treated as empty. Duplicate rows get the same result and are not deduplicated against each
    other. Null ids sort last. Long texts are processed in segments. Empty input gives empty output.
    Other columns are preserved unless an added column has the same name.
    """
    if (
        min_bytes < 2
        or seed_bytes < 1
        or not all(0 < share <= 1 for share in anchor_shares)
    ):
        raise ValueError(
            "Need min_bytes >= 2, seed_bytes >= 1 and anchor shares in (0, 1]"
        )
    fragments = docs.select(
        *document_key(), lit(0).alias("origin"), _text_as_utf8().alias("data")
    )
    fragments = fragments.filter(F.length("data") >= min_bytes)
    duplicate_dfs = []
    for share in anchor_shares:
        duplicate_ranges, remaining = _deduplicate_pieces(
            fragments, min_bytes, max(round(share * min_bytes), 1)
        )
        duplicate_dfs.append(duplicate_ranges)
        delete_materialized(fragments)
        fragments = remaining
    duplicate_windows = find_duplicate_windows(fragments, min_bytes, seed_bytes)
    start_ranges = union_all(
        [*duplicate_dfs, duplicate_windows.withColumn("end", col("start") + 1)]
    )
    byte_ranges = start_ranges.withColumn("end", col("end") + min_bytes - 1)
    spans = store(_collect_spans(_merge_ranges(byte_ranges, DOCUMENT), DOCUMENT))
    delete_materialized(fragments, *duplicate_dfs)
    return _remove_spans(docs, spans)


def _text_as_utf8() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _deduplicate_pieces(
    fragments: DataFrame, length: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the window start ranges of duplicate pieces and the fragments that still need ranking.

    Only the first occurrence of each piece is ranked. It is skipped too if no different piece
    shares its anchor, since its windows then cannot occur earlier.
    """
    start, end = col("start"), col("end")
    # Splitting twice is cheaper than materializing the pieces, nearly all of which are unique.
    candidates = _with_repeated_anchor(
        split_into_pieces(fragments, length, anchor_bytes)
    )
    pieces = candidates.withColumn("end", start + col("windows"))
    earliest = F.min(struct(*DOCUMENT, "start", "end", "origin")).alias("piece")
    first_occurrences = store(
        pieces.groupBy("anchor", "digest").agg(earliest).select("anchor", "piece.*")
    )
    duplicates = pieces.join(
        hint_shuffle_hash(first_occurrences), [*DOCUMENT, "start"], "left_anti"
    )
    duplicate_ranges = store(_merge_ranges(duplicates, DOCUMENT))

    pieces_to_rank = _with_repeated_anchor(first_occurrences)
    delete_materialized(candidates, first_occurrences)
    data = substring("data", start - col("origin") + 1, end - start + length - 1)
    remaining = store(
        fragments.join(
            hint_shuffle_hash(
                _collect_spans(
                    _merge_ranges(pieces_to_rank, _FRAGMENT_KEY), _FRAGMENT_KEY
                )
            ),
            _FRAGMENT_KEY,
        )
        .select(*_FRAGMENT_KEY, "data", inline("spans"))
        .select(*DOCUMENT, start.alias("origin"), data.alias("data"))
    )
    delete_materialized(pieces_to_rank)
    return duplicate_ranges, remaining


def _with_repeated_anchor(pieces: DataFrame) -> DataFrame:
    repeated_anchors = store(
        pieces.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    matched = store(
        pieces.join(hint_shuffle_hash(repeated_anchors), "anchor", "left_semi")
    )
    delete_materialized(repeated_anchors)
    return matched


def _merge_ranges(ranges: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges that share the same key."""
    window_spec = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*key_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _collect_spans(ranges: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    spans = sort_array(collect_list(struct("start", "end")))
    return ranges.groupBy(*key_cols).agg(spans.alias("spans"))


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    spans_col = unique_column_name(docs, "found")
    data_col = unique_column_name(docs, "data")
    removed_spans = coalesce(
        spans_col, array().cast("array<struct<start: int, end: int>>")
    )
    output_cols = {
        "n_bytes": F.length(data_col).cast("long"),
        "removed_spans": removed_spans,
        "kept": replace_spans(col(data_col), removed_spans, "").cast("binary"),
    }
    encoded = join_by_document_key(docs, spans, spans_col).withColumn(
        data_col, _text_as_utf8()
    )
    return encoded.withColumns(output_cols).drop(spans_col, data_col)
