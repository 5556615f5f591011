"""Single-source shortest path lengths for graphs that consist mostly of long chains.

Breadth-first search would take one iteration per link of the longest chain. Instead, the job tracks
paths (`ways`), each recording that `node` is `steps` links from `parent`. A path is *settled* once
its parent is null (the source) and *open* until then. If the parent has only one open incoming
path, ignoring a back edge from the node itself, the two paths are contracted into one. This doubles
the distance covered per iteration, like cyclic reduction of a tridiagonal system (Hockney, 1965).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    some,
    struct,
    when,
)

from viewledger.operators.joins import union_all
from viewledger.sources.scratch import materialize, delete_materialized


def shortest_path_lengths(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the minimum `steps` from the source to each reachable `node`, within each group.

    Links are directed from `parent` to `node`, and a null parent denotes the source. They may
    branch, merge and form cycles. A chain of n links takes about log n iterations, even if it is
    bidirectional. Where alternative paths keep overlapping, an iteration may advance only one link.

    A group has converged when an iteration improves none of its settled paths. It is then excluded
    from later iterations, so slow groups cause no extra work for it. Group columns must not be null.
    """
    ways = materialize(
        links.selectExpr(*group, "node", "parent", "1L AS steps").distinct()
    )
    link_count, results = ways.count(), []
    while True:
        # Materialise so that adaptive query execution can handle join skew from high-degree parents.
        incoming = materialize(_ways_in(ways, group))
        # No shortest path exceeds the link count. Without this bound, cycles would double forever.
        contracted = materialize(
            _contract_paths(ways, incoming, group).filter(col("steps") <= link_count)
        )
        delete_materialized(incoming)
        can_improve = ((count("parent") > 0) & some("improved")).alias("can_improve")
        active_groups = materialize(
            contracted.groupBy(*group).agg(can_improve).filter("can_improve")
        )
        results.append(
            contracted.filter(isnull("parent")).join(
                active_groups, list(group), "left_anti"
            )
        )
        if active_groups.isEmpty():
            return union_all(results).select(*group, "node", "steps")
        ways = contracted.join(active_groups, list(group), "left_semi")


def _ways_in(ways: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each node's `settled` distance, open path count and two open paths, keyed as `parent`."""
    is_settled = col("parent").isNull()
    open_path = when(~is_settled, struct("parent", "steps"))
    nodes = ways.groupBy(*group, "node").agg(
        F.min(when(is_settled, col("steps"))).alias("settled"),
        count("parent").alias("open_ways"),
        F.min(open_path).alias("one"),
        F.max(open_path).alias("other"),
    )
    return nodes.withColumnRenamed("node", "parent")


def _contract_paths(
    ways: DataFrame, incoming: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Run one contraction iteration. The inner join drops paths whose parent has no incoming path.

    Each open path produces at most one open path, so their number never exceeds the link count.
    """
    is_settled = col("parent").isNull()
    open_paths = ways.filter(~is_settled).join(incoming, [*group, "parent"])

    def build_candidate(parent: Column, steps: Column) -> Column:
        return struct(
            parent.alias("parent"), steps.alias("steps"), lit(True).alias("is_new")
        )

    def is_back_edge(path_col: str) -> Column:
        return col(path_col)["parent"].eqNullSafe(col("node"))

    steps = col("steps")
    parent_path = when(is_back_edge("one"), col("other")).otherwise(col("one"))
    can_contract = col("open_ways") <= 1 + (
        is_back_edge("one") | is_back_edge("other")
    ).cast("int")
    contracted = when(
        can_contract,
        build_candidate(parent_path["parent"], steps + parent_path["steps"]),
    )
    # Keep the path as is if its parent has several open paths, as that distance may still improve.
    open_candidate = contracted.otherwise(build_candidate(col("parent"), steps))
    settled_candidate = build_candidate(lit(None), steps + col("settled"))
    is_self_loop = col("parent").eqNullSafe(col("node"))
    candidates = open_paths.select(
        *group, "node", inline(array(open_candidate, settled_candidate))
    )
    candidates = candidates.filter(col("steps").isNotNull() & ~is_self_loop)
    settled_paths = (
        ways.filter(is_settled)
        .withColumn("is_new", lit(False))
        .select(candidates.columns)
    )

    min_steps = F.min("steps")
    prev_min_steps = F.min(when(~col("is_new"), col("steps")))
    improved = is_settled & ~min_steps.eqNullSafe(prev_min_steps)
    return (
        candidates.unionByName(settled_paths)
        .groupBy(*group, "node", "parent")
        .agg(min_steps.alias("steps"), improved.alias("improved"))
    )
