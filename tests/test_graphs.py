"""Tests for graph algorithms against textbook reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from tests.support import assert_rows, create_df, collect_sorted_rows
from viewledger.operators.graphs import pagerank, paths
from viewledger.operators.graphs.components import connected_components
from viewledger.operators.graphs.paths import shortest_path_lengths


def bfs_distances(start, edges):
    """Return the distance from `start` to each reachable node using breadth-first search."""
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in (target for source, target in edges if source == node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                frontier.append(neighbour)
    return distances


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(pairwise(f"chain{n:03}" for n in range(100)))
    edges += [("hub", f"spoke{n}") for n in range(100)]
    edges += [tuple(f"n{n}" for n in rng.sample(range(60), 2)) for _ in range(30)]
    symmetric_edges = edges + [(b, a) for a, b in edges]
    edges_df = create_df(
        spark,
        "a string, b string",
        [*symmetric_edges, ("loop", "loop"), ("half", None)],
    )

    components = defaultdict(list)
    for node, label in collect_sorted_rows(connected_components(edges_df)):
        components[label].append(node)
    assert sum(map(len, components.values())) == len({a for a, _ in symmetric_edges})
    for label, nodes in components.items():
        assert sorted(nodes) == sorted(bfs_distances(label, symmetric_edges))


def test_shortest_paths_on_chains_branches_and_cycles(spark):
    rng = random.Random(3)
    graphs = {
        "chain": list(pairwise([None, *range(200)])),
        "broken": [(None, 0), (0, 1), *pairwise(range(5, 30))],
        "lone cycle": [(0, 1), (1, 2), (2, 0), (2, 3), (4, 4)],
        "entered cycle": [(None, 0), (0, 1), (1, 2), (2, 0), (2, 3), (3, 3)],
        "shortcut": [*pairwise([None, *range(20)]), (2, 15)],
        "fan": [
            (None, 0),
            *((0, n) for n in range(1, 60)),
            *((n, 60) for n in range(1, 60)),
        ],
        "tangle": [
            (None, 0),
            (None, 1),
            *(rng.choices(range(15), k=2) for _ in range(30)),
        ],
    }
    for i in range(200):
        chain = list(pairwise([None, *range(12)]))
        back_edges = [(b, a) for a, b in rng.sample(chain[1:], rng.randint(0, 11))]
        random_edges = [rng.choices(range(14), k=2) for _ in range(rng.randint(0, 6))]
        graphs[f"random {i}"] = [
            *rng.sample(chain, rng.randint(11, 12)),
            *back_edges,
            *random_edges,
        ]
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    expected = [
        (name, node, distance)
        for name, graph in graphs.items()
        for node, distance in bfs_distances(None, graph).items()
        if distance
    ]
    edges_df = create_df(spark, "shape string, parent int, node int", edges)
    assert_rows(shortest_path_lengths(edges_df, ["shape"]), expected)


def test_converged_groups_are_excluded_from_later_iterations(spark, monkeypatch):
    groups_by_iteration = []
    original_ways_in = paths._ways_in

    def record_groups(paths_df, group_cols):
        groups_by_iteration.append({row.shape for row in paths_df.collect()})
        return original_ways_in(paths_df, group_cols)

    monkeypatch.setattr(paths, "_ways_in", record_groups)
    edges = [
        ("short", None, 0),
        *(("long", *edge) for edge in pairwise([None, *range(7)])),
    ]
    shortest_path_lengths(
        create_df(spark, "shape string, parent int, node int", edges), ["shape"]
    )
    assert groups_by_iteration == [{"short", "long"}, {"long"}, {"long"}]


def test_chains_with_back_edges_or_shortcuts_converge_in_few_iterations(
    spark, monkeypatch
):
    row_counts, original_ways_in = [], paths._ways_in

    def record_row_count(paths_df, group_cols):
        row_counts.append(paths_df.count())
        return original_ways_in(paths_df, group_cols)

    monkeypatch.setattr(paths, "_ways_in", record_row_count)
    chain = list(pairwise([None, *range(120)]))
    graphs = {
        "back links": [*chain, *((b, a) for a, b in chain[1:])],
        "detours": [*chain, *((n, n + 3) for n in range(0, 117, 3))],
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    result_df = shortest_path_lengths(
        create_df(spark, "shape string, parent int, node int", edges), ["shape"]
    )
    assert_rows(
        result_df.filter("node = 119"), [("back links", 119, 120), ("detours", 119, 42)]
    )
    assert len(row_counts) <= 9
    assert max(row_counts) <= len(edges) + 2 * 120


def test_page_rank_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_SLICE", 100)
    monkeypatch.setattr(pagerank, "EDGES_PER_TASK", 100)
    rng = random.Random(4)
    edges = {(0, n) for n in range(1, 250)} | {(n, 1) for n in range(2, 120)}
    edges |= {tuple(rng.sample(range(40), 2)) for _ in range(80)}
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    scores = dict.fromkeys(out_degree | in_degree, 1.0)
    for _ in range(6):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(scores, 0.15 + 0.85 * dangling_mass / len(scores))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores

    ranks_df = pagerank.page_rank(
        create_df(spark, "source int, target int", [*edges, *edges]), 6, 0.85
    )
    assert_rows(
        ranks_df, [(node, in_degree[node], score) for node, score in scores.items()]
    )
