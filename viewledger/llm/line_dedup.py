"""Exact and near-duplicate line removal based on edit distance.

Implements a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007) using only DataFrame functions. A variant of a line is the text outside
`max_edits` gaps, each of which deletes zero or one character. Two lines are within the edit
distance if and only if they share a variant, including its gap positions. All lines sharing a
variant are therefore near-duplicates, so each is compared only with the earliest, not pairwise.

A line has two variants per character, so variants are generated coarse to fine. The last gap covers
half the line, then a short segment, and finally a single character. Lines that match outside a
narrow gap also match outside the wider gap containing it. A gap therefore only needs narrowing when
another line matches outside it, and this pruning causes no false negatives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    octet_length,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    xxhash64,
)

from viewledger.llm.frames import (
    DOCUMENT,
    hint_shuffle_hash,
    document_key,
    unique_column_name,
    join_by_document_key,
    store,
)
from viewledger.sources.scratch import delete_materialized


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove lines from `text` that are within `max_edits` character edits of an earlier line.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by line number.
    Matching runs against the input, so a removed line still causes its own later near-duplicates to
    be removed. Blank lines and lines shorter than `min_chars` are kept and never matched. Line
    length is unlimited, but each edit beyond the first multiplies a line's cost by twice its length.

    Adds `n_lines` and `removed_lines` (the zero-based numbers of the removed lines). Null text
    stays null and has no lines; text with every line removed becomes empty. Duplicate rows get the
    same result and are not deduplicated against each other. Empty input gives empty output. Other
    columns are preserved unless they share a name with an added column.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = (
        docs.select(
            *document_key(), posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(r"\S") & (length("line") >= min_chars))
        .select(_place(), "line", xxhash64("line").alias("line_id"))
    )
    # A second hash gives 128 bits in total, making collisions negligible for any corpus.
    line_hashes = store(
        lines.select("place", "line_id", xxhash64(lit(1), "line").alias("check"))
    )
    first_position = F.min("place").alias("place")
    first_occurrences = store(
        line_hashes.groupBy("line_id", "check").agg(first_position).drop("check")
    )
    duplicates = line_hashes.join(first_occurrences, "place", "left_anti").select(
        "place"
    )
    if max_edits:
        candidates = _find_candidate_lines(docs, lines, first_occurrences, max_edits)
        duplicates = duplicates.unionByName(
            _find_near_duplicate_lines(candidates, max_edits)
        )
    duplicates = store(_collect_line_numbers(duplicates))
    delete_materialized(line_hashes, first_occurrences)
    return _remove_lines(docs, duplicates)


def _place() -> Column:
    return struct(*DOCUMENT, "line_no").alias("place")


def _collect_line_numbers(places: DataFrame) -> DataFrame:
    line_numbers = sort_array(collect_set("line_no")).alias("numbers")
    return places.select("place.*").groupBy(*DOCUMENT).agg(line_numbers)


def _find_candidate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first occurrence and text of each line sharing a half-line key with another."""
    half_gaps = store(
        _split_gaps(_initial_gaps(lines, max_edits), _half).select("key", "line_id")
    )
    candidate_line_numbers = _collect_line_numbers(
        first_occurrences.join(
            _filter_shared_gaps(half_gaps).select("line_id").distinct(), "line_id"
        )
    )
    line_texts = (
        docs.select(*document_key(), "text")
        .join(hint_shuffle_hash(candidate_line_numbers), DOCUMENT)
        .select(*DOCUMENT, "numbers", split("text", "\n").alias("lines"))
        .select(*DOCUMENT, "lines", explode("numbers").alias("line_no"))
        .select(_place(), get("lines", "line_no").alias("line"))
    )
    candidates = store(line_texts.withColumn("line_id", xxhash64("line")))
    delete_materialized(half_gaps)
    return candidates


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines with an earlier near-duplicate. Expects distinct lines."""
    half_gaps = _split_gaps(_initial_gaps(lines, max_edits), _half)
    segment_gaps = store(_split_gaps(half_gaps, sqrt))
    variants = store(
        _split_gaps(_filter_shared_gaps(segment_gaps), lambda _: lit(1)).select(
            "key", "place", "tail"
        )
    )
    delete_materialized(segment_gaps)
    first_occurrences = store(
        variants.groupBy("key").agg(F.min("place").alias("earlier"))
    )
    line_texts = lines.select("place", "line")
    candidate_pairs = (
        variants.join(first_occurrences, "key")
        .filter(col("earlier") < col("place"))
        .groupBy("place", "earlier")
        .agg(F.max("tail").alias("tail"))
        .join(line_texts, "place")
        .join(line_texts.toDF("earlier", "other"), "earlier")
    )
    return candidate_pairs.filter(_within_edit_distance(max_edits)).select("place")


def _initial_gaps(lines: DataFrame, max_edits: int) -> DataFrame:
    """Enumerate the placements of all gaps but the last, which spans the rest of the line.

    `gap` is the text in the last gap, `key` hashes the text outside the gaps, `deleted` is the
    number of characters the last gap will eventually delete, and `tail` is the number after it.
    """
    gaps = lines.withColumnRenamed("line", "gap").withColumns(
        {"key": lit(0), "tail": lit(0)}
    )
    deletion_count = explode(array(lit(0), lit(1)))
    for _ in range(max_edits - 1):
        gaps = (
            gaps.withColumn("at", explode(sequence(lit(0), length("gap"))))
            .withColumn("deleted", deletion_count)
            .withColumn("key", xxhash64("key", "at", left("gap", "at")))
            .withColumn("gap", substr("gap", col("at") + col("deleted") + 1))
            .drop("at")
        )
    return gaps.withColumn("deleted", deletion_count).filter(
        octet_length("gap") >= col("deleted")
    )


def _half(places: Column) -> Column:
    return places / 2


def _split_gaps(gaps: DataFrame, width_fn: Callable[[Column], Column]) -> DataFrame:
    """Split each gap into narrower gaps that partition its possible deletion positions."""
    last, width, low, high = map(col, ("last", "width", "low", "high"))
    end = high + col("deleted")
    narrowed_cols = {
        "key": xxhash64("key", last, low, left("gap", low), substr("gap", end + 1)),
        "gap": substr("gap", low + 1, end - low),
        "tail": col("tail") + last - high,
    }
    return (
        gaps.withColumn("last", length("gap") - col("deleted"))
        .withColumn("width", ceil(width_fn(last + 1)).cast("int"))
        .withColumn("low", explode(sequence(lit(0), last, width)))
        .withColumn("high", least(low + width - 1, last))
        .withColumns(narrowed_cols)
        .drop("last", "width", "low", "high")
    )


def _filter_shared_gaps(gaps: DataFrame) -> DataFrame:
    """Keep the gaps whose key occurs in more than one distinct line."""
    is_shared = (F.min("line_id") != F.max("line_id")).alias("differ")
    shared_keys = store(gaps.groupBy("key").agg(is_shared).filter("differ"))
    return gaps.join(hint_shuffle_hash(shared_keys), "key", "left_semi")


def _within_edit_distance(max_edits: int) -> Column:
    """Check whether `line` and `other` are within `max_edits` edits of each other.

    The prefix and suffix outside the gaps only need an equality check.
    """
    suffix_length = col("tail")
    max_length = greatest(length("line"), length("other"))
    prefix_length = max_length - suffix_length - 1 if max_edits == 1 else lit(0)

    def strip_affixes(col_name: str) -> Column:
        return substr(
            col_name,
            prefix_length + 1,
            length(col_name) - prefix_length - suffix_length,
        )

    return (
        (left("line", prefix_length) == left("other", prefix_length))
        & (right("line", suffix_length) == right("other", suffix_length))
        & (levenshtein(strip_affixes("line"), strip_affixes("other")) <= max_edits)
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    duplicates_col = unique_column_name(docs, "found")
    lines_col = unique_column_name(docs, "lines")
    removed_line_numbers = coalesce(duplicates_col, array().cast("array<int>"))
    kept_line_numbers = array_except(
        sequence(lit(0), array_size(lines_col) - 1), removed_line_numbers
    )
    output_cols = {
        "text": array_join(
            transform(kept_line_numbers, lambda line_no: get(lines_col, line_no)), "\n"
        ),
        "n_lines": coalesce(array_size(lines_col), lit(0)),
        "removed_lines": removed_line_numbers,
    }
    docs_with_lines = join_by_document_key(docs, duplicates, duplicates_col).withColumn(
        lines_col, split("text", "\n")
    )
    return docs_with_lines.withColumns(output_cols).drop(duplicates_col, lines_col)
