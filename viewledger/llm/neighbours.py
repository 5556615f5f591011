"""Approximate nearest neighbour search using a small number of Gaussian random projections.

See Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean
space with a tiny index", 2014. With `m` projections, the ratio of projected to true squared distance
follows a chi-square distribution with `m` degrees of freedom. The search can therefore stop once
projected distances are large enough, as any closer vector has very likely been visited already.

The kd-tree is distributed. Its upper levels split the projected space into *regions*, which Spark
uses to partition the vectors, and its lower levels are built locally by the search tasks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viewledger.llm.frames import store
from viewledger.operators.ranking import keep_first, top_n
from viewledger.sources.scratch import delete_materialized

_CELL = ["dimensions", "region", "cell"]
_TILE = [*_CELL, "block"]
_SAMPLE_PER_REGION = 64
_LEAF_POINTS = 64
_FIRST_BATCH = 64
_ROUNDING = 1e-9


class _SearchConfig(NamedTuple):
    """Search parameters shared by all tasks."""

    k: int
    projections: int
    radius_factor: float
    """Maximum allowed ratio of projected to true distance between a query and a neighbour."""
    seed: int


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    projections: int = 16,
    confidence: float = 0.97,
    cell_rows: int = 16_384,
    block_queries: int = 4096,
    max_depth: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Find the `k` nearest vectors for each query, excluding the query's own id.

    Both inputs need `vec_id` and `embedding` columns. Returns `query_id`, `rank`, `vec_id` and
    `score`, the exact Euclidean distance. Ties are broken by the smaller id. Each true neighbour is
    found with probability at least `confidence`.

    There are at most 2 ** `max_depth` regions. Their boundaries are fitted on a sample of about 64
    vectors per region before all vectors are assigned. Regions larger than `cell_rows` are
    hash-partitioned into cells. A query first searches one cell in its own region, then every other
    cell the chi-square test cannot prune. Each task holds one cell and about `block_queries`
    queries. Identical vectors keep only their `k + 1` smallest ids, since the rest can never rank.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero or that contain
    a null or non-finite value. Duplicate ids are deduplicated by keeping the vector that sorts
    first. Vectors of different dimensions never match. A query with fewer than `k` candidates
    returns all of them, so an empty table gives no results. Other columns are ignored.
    """
    if (
        min(k, projections, cell_rows, block_queries, max_depth) < 1
        or not 0 < confidence < 1
    ):
        raise ValueError(
            "confidence must lie between 0 and 1, and the sizes must be positive"
        )
    search = _SearchConfig(
        k, projections, math.sqrt(chi_square_quantile(confidence, projections)), seed
    )
    vectors = store(
        top_n(
            _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1, "copy"
        ).drop("copy")
    )
    region = _fit_regions(vectors, search, cell_rows, max_depth)
    index = store(vectors.withColumn("region", region))
    queries = store(_filter_valid_vectors(queries).withColumn("region", region))
    delete_materialized(vectors)

    boxes = store(_compute_bounding_boxes(index, search, cell_rows))
    cell_counts = broadcast(boxes.select("region", "cells"))
    assigned_cell = _hash_bucket("cells")
    index = index.join(cell_counts, "region").withColumn("cell", assigned_cell)
    unbounded_queries = queries.withColumn("bound", lit(math.inf))
    initial_probes = unbounded_queries.join(cell_counts, "region").withColumn(
        "cell", assigned_cell
    )
    initial_candidates = store(
        _search_cells(initial_probes, index, search, block_queries)
    )

    bounded_queries = _with_distance_bounds(
        queries, initial_candidates, k
    ).withColumnRenamed("region", "home")
    remaining_probes = (
        store(bounded_queries.withColumn("regions", _candidate_regions(boxes, search)))
        .withColumn("region", explode("regions"))
        .join(cell_counts, "region")
        .withColumn("cell", _explode_range("cells"))
        .filter((col("region") != col("home")) | (col("cell") != assigned_cell))
    )
    candidates = initial_candidates.unionByName(
        _search_cells(remaining_probes, index, search, block_queries)
    )
    ranked = top_n(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at `probability` by bisection."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        half = value / 2
        log_terms = (
            shape * math.log(half) - half - math.lgamma(shape + 1) for shape in shapes
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that splits at the median of the widest axis and stores a bounding box per leaf."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._leaves = list(self._split(np.arange(len(points))))
        self._lows = np.array([points[leaf].min(axis=0) for leaf in self._leaves])
        self._highs = np.array([points[leaf].max(axis=0) for leaf in self._leaves])

    def _split(self, indexes: np.ndarray) -> Iterator[np.ndarray]:
        if len(indexes) <= _LEAF_POINTS:
            yield indexes
            return
        points = self._points[indexes]
        middle = len(indexes) // 2
        indexes = indexes[
            np.argpartition(points[:, np.ptp(points, axis=0).argmax()], middle)
        ]
        yield from self._split(indexes[:middle])
        yield from self._split(indexes[middle:])

    def nearest_first(
        self, target: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indexes and distances of all points, nearest first, in growing batches.

        Leaves are visited in order of bounding box distance. A point is yielded as soon as no
        unvisited leaf can contain a closer one.
        """
        box_distances = _l2_norms(np.clip(target, self._lows, self._highs) - target)
        unvisited = np.argsort(box_distances)
        pending = np.empty(0, int)
        distances = np.empty(0)
        batch_size = _FIRST_BATCH
        while len(unvisited):
            current_leaves, unvisited = np.split(
                unvisited, [len(box_distances) - len(unvisited) + 1]
            )
            indexes = np.concatenate([self._leaves[leaf] for leaf in current_leaves])
            pending = np.concatenate([pending, indexes])
            distances = np.concatenate(
                [distances, _l2_norms(self._points[indexes] - target)]
            )
            is_ready = distances <= (
                box_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                batch, ready = np.split(ready, [batch_size])
                yield pending[batch], distances[batch]
                batch_size += len(batch) // 2
            pending = pending[~is_ready]
            distances = distances[~is_ready]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), "embedding").dropna()
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = rows.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    deduplicated = keep_first(valid_vectors, ["vec_id"], ["embedding"])
    return deduplicated.withColumn("dimensions", array_size("embedding"))


def _hash_bucket(count: str) -> Column:
    """Hash `vec_id` into a bucket, reading the number of buckets from the column named by `count`.

    The hash is salted with the column name, so different count columns give independent buckets.
    """
    return pmod(xxhash64(lit(count), "vec_id"), col(count)).cast("int")


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _bucket_count(rows: int) -> Column:
    return ceil(F.count("*") / rows).cast("int")


def _projection_column(search: _SearchConfig) -> Column:
    @arrow_udf("array<double>")
    def project_embeddings(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(_project(embeddings, search)), pa.list_(pa.float64()))

    return project_embeddings("embedding").alias("point")


def _fit_regions(
    vectors: DataFrame, search: _SearchConfig, cell_rows: int, max_depth: int
) -> Column:
    """Fit median splits on a sample and return a column that assigns each embedding to a region.

    Node `n` has children 2n and 2n + 1.
    """
    count = max(vectors.count(), 1)
    depth = min((count // cell_rows).bit_length(), max_depth)
    is_sampled = pmod(xxhash64("vec_id"), lit(count)) < _SAMPLE_PER_REGION << depth
    sample = (
        vectors.filter(is_sampled)
        .sort("vec_id")
        .select(_projection_column(search))
        .toArrow()["point"]
    )
    axes = np.zeros(1 << depth, int)
    medians = np.zeros(1 << depth)
    pending = [(1, _to_matrix(sample.combine_chunks(), search.projections))]
    while pending:
        node, points = pending.pop()
        if node < len(axes) and len(points):
            axes[node] = points.var(axis=0).argmax()
            medians[node] = np.median(points[:, axes[node]])
            is_high = points[:, axes[node]] > medians[node]
            pending += [(2 * node, points[~is_high]), (2 * node + 1, points[is_high])]

    @arrow_udf("int")
    def assign_region(embeddings: pa.Array) -> pa.Array:
        points = _project(embeddings, search)
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int32)
        for _ in range(depth):
            nodes = 2 * nodes + (points[rows, axes[nodes]] > medians[nodes])
        return pa.array(nodes - len(axes))

    return assign_region("embedding")


def _compute_bounding_boxes(
    index: DataFrame, search: _SearchConfig, cell_rows: int
) -> DataFrame:
    """Compute each region's cell count (`cells`) and bounding box corners (`low`, `high`)."""
    coordinates = [col("point")[axis] for axis in range(search.projections)]
    regions = index.select("region", _projection_column(search)).groupBy("region")
    return regions.agg(
        _bucket_count(cell_rows).alias("cells"),
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
    )


def _with_distance_bounds(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add `bound`, an upper bound on neighbour distance (infinite until `k` are found)."""
    bounds = candidates.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") == k, F.max("score")).alias("bound")
    )
    return queries.join(bounds, "vec_id", "left").fillna(math.inf, ["bound"])


def _candidate_regions(boxes: DataFrame, search: _SearchConfig) -> Column:
    """Return the regions whose bounding box is within the search radius for a query's `bound`."""
    table = boxes.toArrow()
    regions = table["region"].to_numpy()
    lows = _to_matrix(table["low"].combine_chunks(), search.projections)
    highs = _to_matrix(table["high"].combine_chunks(), search.projections)

    @arrow_udf("array<int>")
    def find_regions_in_radius(embeddings: pa.Array, bounds: pa.Array) -> pa.Array:
        regions_per_query = [
            regions[
                _l2_norms(np.clip(point, lows, highs) - point)
                <= _search_radius(point, bound, search)
            ]
            for point, bound in zip(
                _project(embeddings, search), bounds.to_pylist(), strict=True
            )
        ]
        return pa.array(regions_per_query, pa.list_(pa.int32()))

    return find_regions_in_radius("embedding", "bound")


def _search_cells(
    visits: DataFrame, index: DataFrame, search: _SearchConfig, block_queries: int
) -> DataFrame:
    """Find each query's top candidates in every cell it probes. Unprobed cells are not shuffled."""
    block_counts = store(
        visits.groupBy(*_CELL).agg(_bucket_count(block_queries).alias("blocks"))
    )

    def group_by_tile(rows: DataFrame, block: Column, *extra_cols: str) -> GroupedData:
        tiled = rows.join(block_counts, _CELL).withColumn("block", block)
        return tiled.select(*_TILE, "vec_id", "embedding", *extra_cols).groupBy(*_TILE)

    def search_tile(block: pa.Table, cell: pa.Table) -> pa.Table:
        return _search_cell(block, cell, search)

    cogrouped = group_by_tile(visits, _hash_bucket("blocks"), "bound").cogroup(
        group_by_tile(index, _explode_range("blocks"))
    )
    return cogrouped.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )


def _search_cell(block: pa.Table, cell: pa.Table, search: _SearchConfig) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if block.num_rows and cell.num_rows:
        # Sort by id so that results do not depend on shuffle order.
        ids, vectors, points = _to_numpy_arrays(cell.sort_by("vec_id"), search)
        tree = KdTree(points)
        bounds = block["bound"].to_pylist()
        for query_id, query, point, bound in zip(
            *_to_numpy_arrays(block, search), bounds, strict=True
        ):
            best_ids = np.empty(0, np.int64)
            scores = np.empty(0)
            radius = _search_radius(point, bound, search)
            for indexes, projected_distances in tree.nearest_first(point):
                indexes = indexes[
                    (projected_distances <= radius) & (ids[indexes] != query_id)
                ]
                exact_distances = _l2_norms(vectors[indexes] - query)
                best_ids = np.append(best_ids, ids[indexes[exact_distances <= bound]])
                scores = np.append(scores, exact_distances[exact_distances <= bound])
                top_k = np.lexsort((best_ids, scores))[: search.k]
                best_ids, scores = best_ids[top_k], scores[top_k]
                if len(scores) == search.k:
                    bound = scores[-1]
                    radius = _search_radius(point, scores[-1], search)
                if projected_distances[-1] > radius:
                    break
            results.append((np.full(len(scores), query_id), best_ids, scores))
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _search_radius(point: np.ndarray, bound: float, search: _SearchConfig) -> float:
    """Convert a true-distance `bound` to a projected search radius using the chi-square test."""
    return search.radius_factor * bound + _ROUNDING * np.abs(point).max()


def _to_numpy_arrays(
    rows: pa.Table, search: _SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and projected points. All vectors must have the same dimension."""
    embeddings = rows["embedding"].combine_chunks()
    vectors = _to_matrix(embeddings, len(embeddings[0]))
    return rows["vec_id"].to_numpy(), vectors, _project(embeddings, search)


def _project(embeddings: pa.Array, search: _SearchConfig) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    points = np.empty((len(lengths), search.projections))
    for length in np.unique(lengths):
        rng = np.random.default_rng(search.seed)
        projection_matrix = rng.standard_normal((length, search.projections))
        has_length = lengths == length
        points[has_length] = (
            _to_matrix(embeddings.filter(has_length), length) @ projection_matrix
        )
    return points


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def _l2_norms(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
