"""Helpers for processing a task's rows in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_SIZE = 1 << 16
"""Characters or bytes per chunk, sized so that arrays with one number for each fit in CPU cache."""


def chunked[T](
    items: Iterable[T], size_of: Callable[[T], int], chunk_size: int = CHUNK_SIZE
) -> Iterator[list[T]]:
    """Yield lists of consecutive items, ending each once it reaches or exceeds `chunk_size`."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size_of(item) + 1
        if total >= chunk_size:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def map_texts(
    text_col: Column | str,
    func: Callable[[list[str]], Iterable],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF.

    `func` must return one value per text. Nulls are passed as empty strings.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batch: pa.Array) -> pa.Array:
        chunks = chunked((text.as_py() or "" for text in batch), len, chunk_size)
        results = [pa.array(func(chunk), arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters and runs it twice.
    return apply.asNondeterministic()(make_valid_utf8(text_col))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, using the SplitMix64 multipliers."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed
