"""PageRank over a fixed number of iterations.

Each iteration propagates damped scores along the edges (the operator `M`) and adds the same base
rank `b` to every node, which accounts for teleportation and for dangling nodes (those with no
outgoing edges). Starting from `b[0] = 1` for every node, `k` iterations give

    score = b[k] + b[k - 1] * M(1) + b[k - 2] * M(M(1)) + ... + b[0] * M(...M(1))

The *terms* `M(1)`, `M(M(1))` and so on do not depend on the base ranks, so they are computed first,
with one join each, and weighted afterwards. Unlike standard power iteration, no iteration waits
for a global aggregate or processes nodes that no longer receive contributions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from viewledger.operators.joins import union_all
from viewledger.sources.scratch import checkpoint, materialize

EDGES_PER_SLICE = 25_000
EDGES_PER_TASK = 1_000_000
_ROUTE = ["node", "slice"]


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its in-degree (`incoming`) and PageRank `score`.

    Edges are deduplicated on `source` and `target`. Scores start at 1 and always sum to the number
    of nodes, because the scores of dangling nodes are redistributed across all nodes.
    """
    edges = materialize(edges.select("source", "target").distinct())
    num_partitions = math.ceil(edges.count() / EDGES_PER_TASK) + 1
    nodes = materialize(_compute_degrees(edges))
    # Partition and sort the edges once, so each iteration shuffles only the current term.
    salted = (
        _build_salted_edges(edges, nodes)
        .repartition(num_partitions, *_ROUTE)
        .sortWithinPartitions(*_ROUTE)
    )
    salted.persist()

    terms = [
        nodes.select("node", "outgoing", lit(0).alias("step"), lit(1.0).alias("amount"))
    ]
    try:
        for _ in range(iterations):
            terms.append(
                checkpoint(_propagate_rank(terms[-1], salted, num_partitions, damping))
            )
    finally:
        salted.unpersist()

    all_terms = union_all(terms)
    dangling_mass = dict(
        all_terms.filter(col("outgoing") == 0).groupBy("step").sum("amount").collect()
    )
    base_ranks = _compute_base_ranks(
        dangling_mass, max(nodes.count(), 1), iterations, damping
    )
    weight = get(lit(base_ranks), iterations - col("step"))
    scores = all_terms.groupBy("node").agg(F.sum(col("amount") * weight).alias("score"))
    return nodes.select("node", "incoming").join(scores, "node")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each `node` with its out-degree (`outgoing`) and in-degree (`incoming`)."""
    endpoints = edges.unpivot([], ["source", "target"], "role", "node")
    return endpoints.groupBy("node").agg(
        count_if(col("role") == "source").alias("outgoing"),
        count_if(col("role") == "target").alias("incoming"),
    )


def _salt_count(out_degree_col: str) -> Column:
    """Return the number of salt buckets needed to spread a node's outgoing edges across tasks."""
    return ceil(col(out_degree_col) / EDGES_PER_SLICE)


def _build_salted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Key edges by `node` and salt (`slice`). Adding the target's out-degree saves a join per iteration."""
    for endpoint in ("source", "target"):
        degrees = nodes.select("node", "outgoing").toDF(
            endpoint, f"{endpoint}_outgoing"
        )
        edges = edges.join(degrees, endpoint)
    salt = pmod(xxhash64("target"), _salt_count("source_outgoing")).alias("slice")
    return edges.select(col("source").alias("node"), salt, "target", "target_outgoing")


def _propagate_rank(
    term: DataFrame, salted_edges: DataFrame, num_partitions: int, damping: float
) -> DataFrame:
    """Distribute each node's damped rank evenly among its targets."""
    sources = term.filter(col("outgoing") > 0).select(
        "node",
        explode(sequence(lit(0), _salt_count("outgoing") - 1)).alias("slice"),
        (col("step") + 1).alias("step"),
        (damping * col("amount") / col("outgoing")).alias("share"),
    )
    contributions = salted_edges.join(
        sources.repartition(num_partitions, *_ROUTE).hint("merge"), _ROUTE
    )
    return (
        contributions.groupBy("target", "target_outgoing", "step")
        .sum("share")
        .toDF(*term.columns)
    )


def _compute_base_ranks(
    dangling_mass: Mapping[int, float], node_count: int, iterations: int, damping: float
) -> list[float]:
    """Return the base rank that every node receives initially and in each iteration.

    `dangling_mass` maps each step to the total rank that its term places on dangling nodes.
    """
    base_ranks = [1.0]
    for _ in range(iterations):
        total_mass = sum(
            base * dangling_mass.get(step, 0.0)
            for step, base in enumerate(reversed(base_ranks))
        )
        base_ranks.append(1 - damping + damping * total_mass / node_count)
    return base_ranks
