"""Distributed prefix doubling with discarding.

See Manber and Myers, "Suffix arrays", 1993, and Dementiev et al., "Better external memory suffix
array construction", 2008.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from viewledger.llm.batches import mix64
from viewledger.llm.frames import DOCUMENT, hint_shuffle_hash, store
from viewledger.sources.scratch import delete_materialized

_POSITION = ["fragment", "offset", "windows"]
_PAIR = ["first", "second"]


def find_duplicate_windows(
    fragments: DataFrame, length: int, seed_bytes: int
) -> DataFrame:
    """Return the document key and `start` of each `length`-byte window with an earlier occurrence.

    Each fragment holds a document's `data` from byte offset `origin` and contains at least one
    window. Initial ranks are hashes of prefixes of up to `seed_bytes`. Each pass sorts positions by
    their own rank and the rank one prefix ahead, doubling the ranked prefix length. Suffixes with
    a unique prefix are discarded. Iteration stops when none remain or the prefixes reach `length`.
    """
    lengths = [length, (length + 1) // 2]
    while lengths[-1] > seed_bytes:
        lengths.append((lengths[-1] + 1) // 2)
    seed_length = lengths[-1]
    shift, *shifts = [
        longer - shorter for shorter, longer in pairwise(reversed(lengths))
    ]

    fragments = store(fragments.withColumn("fragment", monotonically_increasing_id()))
    offset = col("offset")
    pairs = (
        fragments.withColumn("windows", F.length("data") - length + 1)
        .withColumn(
            "offset", explode(sequence(lit(0), F.length("data") - seed_length - shift))
        )
        .filter(_is_needed(shifts))
        .select(
            *_POSITION,
            xxhash64(substring("data", offset + 1, seed_length)).alias("first"),
            xxhash64(substring("data", offset + shift + 1, seed_length)).alias(
                "second"
            ),
        )
    )
    while shifts and not pairs.isEmpty():
        shift, *shifts = shifts
        next_pairs = store(_pair_ranks(_rerank(pairs), shift, _is_needed(shifts)))
        delete_materialized(pairs)
        pairs = next_pairs

    position = struct(*DOCUMENT, (col("origin") + offset).alias("start")).alias("place")
    ranked = store(
        _rerank(pairs)
        .join(hint_shuffle_hash(fragments), "fragment")
        .select("rank", position)
    )
    delete_materialized(fragments, pairs)
    earliest = store(ranked.groupBy("rank").agg(F.min("place").alias("earliest")))
    return (
        ranked.join(earliest, "rank")
        .filter(col("earliest") < col("place"))
        .select("place.*")
    )


def _is_needed(shifts: list[int]) -> Column:
    """Return whether a position's rank propagates to a window start under the remaining `shifts`."""
    distances = {0}
    for shift in shifts:
        distances |= {distance + shift for distance in distances}
    last_start = col("windows") - 1
    return reduce(
        or_,
        (
            (col("offset") - distance).between(0, last_start)
            for distance in sorted(distances)
        ),
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort positions by rank pair, assign equal pairs the same `rank`, and drop unique pairs.

    Equal pairs can span range partitions, so a passage may occur any number of times.
    """
    sorted_pairs = pairs.repartitionByRange(*_PAIR, "fragment").sortWithinPartitions(
        *_PAIR
    )
    return sorted_pairs.mapInArrow(
        _rank_runs, "fragment long, offset int, windows int, rank long"
    )


def _rank_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a rank to each run of equal pairs in a sorted partition.

    A run at a batch boundary may continue in another batch or task. It is always kept and gets a
    negative rank derived only from its pair, so all its parts agree without coordination.
    """
    rank_offset = TaskContext.get().partitionId() << 36
    for batch in filter(len, batches):
        first, second = (batch[name].to_numpy().view(np.uint64) for name in _PAIR)
        is_run_start = np.append(
            True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        )
        run_ids = np.cumsum(is_run_start)
        is_boundary = (run_ids == 1) | (run_ids == run_ids[-1])
        ranks = rank_offset + run_ids
        ranks[is_boundary] = mix64(
            mix64(first[is_boundary]) + second[is_boundary]
        ).view(np.int64) | -(2**63)
        rank_offset += run_ids[-1]
        is_unique = is_run_start & np.roll(is_run_start, -1) & ~is_boundary
        yield batch.select(_POSITION).append_column("rank", pa.array(ranks)).filter(
            ~is_unique
        )


def _pair_ranks(ranked: DataFrame, shift: int, is_needed: Column) -> DataFrame:
    """Pair each rank with the rank `shift` bytes ahead.

    Positions missing either rank are dropped because their longer prefix is unique.
    """
    exploded = (
        ranked.withColumn("is_second", explode(array(lit(False), lit(True))))
        .withColumn("offset", col("offset") - col("is_second").cast("int") * shift)
        .filter(is_needed)
    )
    # Skip map-side aggregation: a position's two ranks rarely come from the same task.
    positions = exploded.repartition("fragment").groupBy(*_POSITION)
    paired = positions.agg(
        F.max(when(~col("is_second"), col("rank"))).alias("first"),
        F.max(when(col("is_second"), col("rank"))).alias("second"),
    )
    return paired.dropna(subset=_PAIR)
