import math

import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from viewledger.llm import neighbours
from viewledger.llm.neighbours import KdTree, chi_square_quantile, nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    "tiling",
    [{}, {"cell_rows": 700, "block_queries": 40}, {"cell_rows": 400, "max_depth": 1}],
)
def test_recall_against_brute_force(spark, tiling):
    points = (
        np.random.default_rng(1).standard_normal((3000, 48)).astype("f4").astype(float)
    )
    vectors = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    result = nearest_neighbours(
        vectors.filter("vec_id % 30 = 0"), vectors, **tiling
    ).collect()
    assert len(result) == 100 * 10
    hits = 0
    for row in result:
        distances = np.linalg.norm(points - points[row.query_id], axis=1)
        assert row.score == pytest.approx(distances[row.vec_id], rel=1e-12)
        hits += row.vec_id in np.argsort(distances)[1:11]
    assert hits / len(result) >= 0.95


def test_clustered_queries_probe_few_cells_and_duplicates_are_searched_once(
    spark, monkeypatch
):
    row_counts = []
    search_cells = neighbours._search_cells

    def search_cells_spy(probes, index, *args):
        row_counts.append((probes.count(), index.count()))
        return search_cells(probes, index, *args)

    monkeypatch.setattr(neighbours, "_search_cells", search_cells_spy)
    rng = np.random.default_rng(3)
    centres = np.repeat(30 * rng.standard_normal((40, 32)), 100, axis=0)
    points = (centres + rng.standard_normal(centres.shape)).astype("f4").astype(float)
    points = np.concatenate([points, np.tile(points[1], (2000, 1))])
    vectors = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    result = nearest_neighbours(
        vectors.filter("vec_id % 30 = 0"), vectors, cell_rows=100
    ).collect()

    def find_exact_knn(query_id):
        order = np.argsort(
            np.linalg.norm(points - points[query_id], axis=1), kind="stable"
        )
        return order[order != query_id][:10]

    expected = {
        (query_id, vec_id)
        for query_id in range(0, 6000, 30)
        for vec_id in find_exact_knn(query_id)
    }
    pairs = {(row.query_id, row.vec_id) for row in result}
    assert len(pairs) == len(result) == len(expected)
    assert len(pairs & expected) / len(expected) >= 0.95
    # Each of the 200 queries has 64 candidate regions.
    assert sum(num_probes for num_probes, _ in row_counts) < 200 * 8
    assert {index_size for _, index_size in row_counts} == {4000 + 10}


def test_unindexed_query_returns_all_candidates_when_fewer_than_k(spark):
    vectors = table(spark, [(n, [float(n), 0.0]) for n in range(1, 6)], VECTOR_SCHEMA)
    query = table(spark, [(9, [-1.0, 0.0])], VECTOR_SCHEMA)
    result = nearest_neighbours(query, vectors, cell_rows=1).collect()
    assert sorted(map(tuple, result)) == [(9, n, n, n + 1.0) for n in range(1, 6)]
    assert nearest_neighbours(query, vectors.limit(0)).collect() == []


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [(n, [1.0, 2.0]) for n in range(10, 400)] + [
        (1, [4.0, 6.0]),
        (1, [4.0, 6.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows += [
        *enumerate(invalid_vectors, 2),
        (None, [1.0, 2.0]),
        (8, [1.0] * 5000),
        (9, [2.0] * 5000),
    ]
    vectors = with_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA), "cell", "score", "rank"
    )
    result = nearest_neighbours(
        vectors.filter("vec_id <= 11"), vectors, k=2, cell_rows=150
    )
    high_dim_distance = pytest.approx(math.sqrt(5000))
    assert sorted(map(tuple, result.collect())) == [
        *[
            (1, 1, 10, 5.0),
            (1, 2, 11, 5.0),
            (8, 1, 9, high_dim_distance),
            (9, 1, 8, high_dim_distance),
        ],
        *[(10, 1, 11, 0.0), (10, 2, 12, 0.0), (11, 1, 10, 0.0), (11, 2, 12, 0.0)],
    ]


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(2).standard_normal((1500, 3))
    order = np.concatenate(
        [indices for indices, _ in KdTree(points).nearest_first(points[0])]
    )
    assert (
        order.tolist()
        == np.argsort(np.linalg.norm(points - points[0], axis=1)).tolist()
    )


@pytest.mark.parametrize(
    ("degrees", "tabulated"), [(1, 3.841), (6, 12.592), (16, 26.296)]
)
def test_chi_square_quantiles(degrees, tabulated):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabulated, abs=1e-3)


def test_empty_table(spark):
    vectors = table(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(vectors, vectors).collect() == []
