"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from viewledger.sources.scratch import materialize, delete_materialized

_PASSES_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` connected to another by an edge (`a`, `b`).

    The label is an arbitrary node of the component. Each iteration merges nodes that pick the same
    neighbour as their leader. Picking by a reseeded hash shrinks any graph by a constant factor, so
    the iteration count is logarithmic even for a long chain. Each seed is reused for a few
    iterations, so stars and dense clusters collapse onto their minimum-hash node. High-degree nodes
    are pre-aggregated before each shuffle, and adaptive query execution handles their join skew.
    """
    leader_history = []
    edges = _materialize_undirected_edges(edges, "a", "b")
    while not edges.isEmpty():
        leaders = materialize(
            _pick_leaders(edges, seed=len(leader_history) // _PASSES_PER_HASH)
        )
        leader_history.append(leaders)
        with_leaders = edges.join(leaders.toDF("a", "leader_a"), "a")
        with_leaders = with_leaders.join(leaders.toDF("b", "leader_b"), "b")
        contracted = _materialize_undirected_edges(with_leaders, "leader_a", "leader_b")
        delete_materialized(edges)
        edges = contracted

    # No edges remain, so labels start empty. Working backwards, each node inherits its leader's label.
    labels = edges.toDF("node", "component").limit(0)
    for leaders in reversed(leader_history):
        merged = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = merged.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _materialize_undirected_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Materialise the distinct undirected edges, excluding self-loops."""
    canonical = edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return materialize(canonical.filter(col("a") != col("b")).distinct())


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its `leader`, the minimum-hash node among itself and its neighbours."""

    def build_candidate(node_col: str) -> Column:
        return struct(
            xxhash64(lit(str(seed)), node_col).alias("hash"), col(node_col).alias("id")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_candidate("a"), build_candidate("b")).alias("pick"),
    )
    return candidates.groupBy("node").agg(F.min("pick")["id"].alias("leader"))
