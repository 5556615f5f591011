"""Duplicate key detection that lets rows with unique keys skip the shuffle.

Deduplication and upserts leave those rows unchanged. Identifying them only requires shuffling
key hashes, which is much cheaper than shuffling full rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from viewledger.operators.joins import union_all
from viewledger.sources.scratch import materialize, delete_materialized

# Maximum number of 64-bit words in the bitmap, which bounds its broadcast size.
BITMAP_WORDS = 2**20


class RepeatedKeys:
    """A hash bitmap of the keys that occur more than once across the given DataFrames.

    `lone` and `contested` split each input into unique and possibly duplicated rows. There are no
    false negatives, but bit collisions cause false positives: about 1 in 70 for a million
    duplicate keys. The inputs are recomputed for each part, so they must be deterministic.

    An input key also counts as a duplicate if it appears in `rivals`; duplicates found only in
    `rivals` are ignored. `within` is a predicate that every duplicate key satisfies, such as a
    range. It enables file skipping when scanning for keys and for possibly duplicated rows.
    """

    def __init__(
        self,
        key: Sequence[str],
        *dfs: DataFrame,
        rivals: DataFrame | None = None,
        within: Column | None = None,
    ) -> None:
        self._within = lit(True) if within is None else within
        keys = union_all(rows.select(*key) for rows in dfs)
        is_duplicate = count("*") > 1
        if rivals is not None:
            keys = union_all([keys.withColumn("_own", lit(True)), rivals.select(*key)])
            is_duplicate &= bool_or("_own")
        # Cast first: equal values only have equal hashes if their types match.
        self._hash = xxhash64(
            *(col(name).cast(keys.schema[name].dataType) for name in key)
        )
        hash_groups = keys.filter(self._within).groupBy(self._hash.alias("_hash"))
        duplicates = hash_groups.agg(is_duplicate.alias("_repeated")).filter(
            "_repeated"
        )
        word, bit = _place(col("_hash"))
        self._bitmap = duplicates.groupBy(word.alias("_word")).agg(
            bit_or(bit).alias("_bits")
        )

    @contextmanager
    def stored(self) -> Iterator["RepeatedKeys"]:
        """Materialize the bitmap within the context so that each job does not recompute it."""
        lazy_bitmap = self._bitmap
        self._bitmap = materialize(lazy_bitmap)
        try:
            yield self
        finally:
            delete_materialized(self._bitmap)
            self._bitmap = lazy_bitmap

    def lone(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is guaranteed to be unique, without shuffling them."""
        return self._match(rows, "left_anti")

    def contested(self, rows: DataFrame) -> DataFrame:
        """Return the complement of `lone`: all rows for every key that may be duplicated."""
        return self._match(rows, "left_semi")

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        word, bit = _place(self._hash)
        is_bit_set = [word == col("_word"), col("_bits").bitwiseAND(bit) != 0]
        return rows.join(broadcast(self._bitmap), [self._within, *is_bit_set], how)


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's word index in the bitmap and its bitmask within that word."""
    word = shiftrightunsigned(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1)
    position = key_hash.bitwiseAND(63).cast("int")
    return word, call_function("shiftleft", lit(1).cast("long"), position)
