"""Content-defined chunking, which splits duplicate text at the same boundaries.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). A *piece* is a run of consecutive windows with the same
anchor. Identical windows have identical anchors, regardless of position.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.batches import CHUNK_SIZE, chunked, mix64

_PIECE_SCHEMA = (
    "anchor long, digest long, doc long, tie int, origin int, start int, windows int"
)
_POSITION_MASK = np.uint64(2**24 - 1)


class _Segment(NamedTuple):
    """A slice of a fragment beginning at byte offset `start`, with the fragment's key."""

    data: bytes
    doc: int
    tie: int
    origin: int
    start: int


def split_into_pieces(
    fragments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return each piece's `anchor` and `digest` hashes, `start` offset and number of `windows`.

    Consecutive pieces that all duplicate earlier pieces of the same text are collapsed into one row
    with the first piece's hashes. Repetitive text therefore shuffles only a few rows instead of one
    per repetition.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunked(
            _iter_segments(batches, length), lambda segment: len(segment.data)
        )
        pieces = (
            _split_segments(segments, length, anchor_bytes) for segments in chunks
        )
        return map(pa.concat_batches, chunked(pieces, len))

    return fragments.select("data", "doc", "tie", "origin").mapInArrow(
        split_batches, _PIECE_SCHEMA
    )


def _iter_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[_Segment]:
    """Split fragments into overlapping, bounded-size segments, with each window in exactly one."""
    for batch in batches:
        values, *keys = batch.columns
        for value, doc, tie, origin in zip(
            values, *(key.to_pylist() for key in keys), strict=True
        ):
            data = value.as_py()
            for offset in range(0, len(data) - length + 1, CHUNK_SIZE):
                segment_data = data[offset : offset + CHUNK_SIZE + length - 1]
                yield _Segment(segment_data, doc, tie, origin, origin + offset)


def _split_segments(
    segments: list[_Segment], length: int, anchor_bytes: int
) -> pa.RecordBatch:
    buffers, docs, ties, origins, segment_starts = zip(*segments, strict=True)
    bounds = np.cumsum([0, *map(len, buffers)])
    start_limits = bounds[1:] - length + 1
    hashes = _substring_hashes(b"".join(buffers), anchor_bytes)
    anchors = _sliding_argmin(hashes, length - anchor_bytes + 1)

    is_split_point = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_split_point[bounds[:-1]] = is_split_point[start_limits] = True
    split_points = np.flatnonzero(is_split_point)
    segment_ids = np.searchsorted(bounds, split_points[:-1], side="right") - 1
    in_segment = split_points[:-1] < start_limits[segment_ids]
    starts = split_points[:-1][in_segment]
    ends = split_points[1:][in_segment]
    segment_ids = segment_ids[in_segment]

    digests = (ends - starts).astype(np.uint64)
    last_substring = ends - 1 + length - anchor_bytes
    for step in range(0, 2 * length - anchor_bytes, anchor_bytes):
        digests = mix64(digests) + hashes[np.minimum(starts + step, last_substring)]

    is_duplicate = np.ones(len(digests), bool)
    is_duplicate[
        np.unique(digests + segment_ids.view(np.uint64), return_index=True)[1]
    ] = False
    is_run_start = ~(is_duplicate & np.roll(is_duplicate, 1))
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    digests = digests[is_run_start]
    segment_ids = segment_ids[is_run_start]

    shift = (np.array(segment_starts) - bounds[:-1])[segment_ids]
    return pa.record_batch(
        {
            "anchor": hashes[anchors[starts]].view(np.int64),
            "digest": digests.view(np.int64),
            "doc": np.array(docs, np.int64)[segment_ids],
            "tie": np.array(ties, np.int32)[segment_ids],
            "origin": np.array(origins, np.int32)[segment_ids],
            "start": (starts + shift).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
        }
    )


def _substring_hashes(data: bytes, size: int) -> np.ndarray:
    """Compute a 64-bit hash of the `size`-byte substring at every offset."""
    covered = min(size, 8)
    words = np.ndarray(len(data) - covered + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix64(words << np.uint64(64 - 8 * covered))
    while step := min(covered, size - covered):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes, leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)
