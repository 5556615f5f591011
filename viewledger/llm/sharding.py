"""Row-balanced sharding that co-locates linked documents, using only the DataFrame API.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013.
"""

import json
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    every,
    from_json,
    get,
    inline,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from viewledger.llm.frames import (
    join_by_row_key,
    with_duplicate_index,
    row_key,
    store,
    with_offsets,
)
from viewledger.sources.scratch import delete_materialized

MAX_SHARDS = 1024
"""Limits the data the driver collects and distributes per pass: two counts per pair of shards."""

_QUOTA_PASSES = 3


def shard_documents(
    docs: DataFrame, shards: int, link_by: str = "text", max_passes: int = 8
) -> DataFrame:
    """Add `shard` and `slot` using `assign_shards`, linking rows with the same `link_by` value.

    Each group forms a star around one hub rather than a clique. A group that exceeds its shard's
    capacity fills that shard, and its remaining rows stay spread across the others. Nulls are never
    linked, but empty strings are. Every row gets a unique slot, including duplicates and rows with
    a null id, and has the same weight regardless of text length. Empty input gives empty output.
    Other columns are preserved unless an added column has the same name.
    """
    digest = unhex(md5(col(link_by).cast("string")))
    rows = with_duplicate_index(
        docs.select(row_key().alias("row"), digest.alias("group"))
    )
    nodes = store(rows.select(struct("row", "copy").alias("node"), "group"))
    groups = nodes.groupBy("group").agg(
        F.min("node").alias("a"), F.count("*").alias("members")
    )
    hubs = store(groups.filter(col("members") > 1))
    edges = nodes.join(hubs, "group").withColumnRenamed("node", "b")
    assignments = assign_shards(nodes, edges, shards, max_passes)
    return join_by_row_key(docs, assignments.select("node.row", "shard", "slot"))


def assign_shards(
    nodes: DataFrame, edges: DataFrame, shards: int, max_passes: int = 8
) -> DataFrame:
    """Assign each distinct `node` a `shard` and a zero-based `slot` within that shard.

    Shard row counts differ by at most one, and few edges (`a`, `b`) cross shards. Linked nodes are
    first assigned round-robin. In each pass they propose moving to the shard with the most of their
    neighbours, and moves are applied in descending order of gain, up to the quotas. Isolated nodes
    do not affect the edge cut, so they fill the remaining capacity last. The result is
    deterministic.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    nodes = nodes.select("node")
    base_size, remainder = divmod(nodes.count(), shards)
    capacities = [base_size + (shard < remainder) for shard in range(shards)]
    symmetric_edges = store(_symmetrize_edges(edges))
    labels = store(_assign_initial_shards(symmetric_edges, shards))
    free_slots = _remaining_capacity(labels, capacities)

    for pass_index in range(max_passes):
        proposals = store(_propose_moves(symmetric_edges, labels))
        counts = _count_by(proposals, "is_hub", "shard", "wanted")
        # Alternate between hubs and their neighbours; moving both at once would just swap them.
        for move_hubs in (pass_index % 2 == 1, pass_index % 2 == 0):
            demand = {
                (a, b): count for is_hub, a, b, count in counts if is_hub == move_hubs
            }
            quotas, free_slots = compute_move_quotas(demand, free_slots)
            if quotas:
                break
        else:
            break
        new_labels = store(
            _apply_moves(
                labels, proposals.filter(col("is_hub") == move_hubs), quotas, shards
            )
        )
        delete_materialized(labels, proposals)
        labels = new_labels
    delete_materialized(symmetric_edges)
    return _assign_slots(nodes, labels, capacities, free_slots)


def compute_move_quotas(
    demand: dict[tuple[int, int], int], free_slots: list[int]
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return the move quota per (source, target) shard pair and each shard's remaining capacity.

    Moves in opposite directions are paired as swaps, which need no free capacity. Other moves use
    the available slots, and later passes reuse the slots those moves free up.
    """
    quotas = Counter(demand) & Counter(
        {pair[::-1]: count for pair, count in demand.items()}
    )
    free_slots = list(free_slots)
    for _ in range(_QUOTA_PASSES):
        for (source, target), count in sorted(demand.items()):
            granted = min(count - quotas[source, target], free_slots[target])
            quotas[source, target] += granted
            free_slots[source] += granted
            free_slots[target] -= granted
    return dict(+quotas), free_slots


def _count_by(df: DataFrame, *columns: str) -> list:
    return df.groupBy(*columns).count().collect()


def _remaining_capacity(labels: DataFrame, capacities: list[int]) -> list[int]:
    shard_sizes = dict(_count_by(labels, "shard"))
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges.filter(col("a") != col("b")).select(inline(array(*directions)))


def _assign_initial_shards(edges: DataFrame, shards: int) -> DataFrame:
    """Assign linked nodes round-robin and flag hubs, which sort before all their neighbours."""
    linked = edges.groupBy("node").agg(
        every(col("node") < col("neighbour")).alias("is_hub")
    )
    shard = (col("offset") % shards).cast("int").alias("shard")
    return with_offsets(linked, [], ["node"]).select("node", "is_hub", shard)


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Find nodes with more neighbours in a target shard (`wanted`) than in their current shard.

    `gain` is the difference between the two neighbour counts.
    """
    neighbour_labels = labels.select(
        col("node").alias("neighbour"), col("shard").alias("wanted")
    )
    neighbour_counts = (
        edges.join(neighbour_labels, "neighbour").groupBy("node", "wanted").count()
    )
    local_count = when(col("wanted") == col("shard"), col("count")).otherwise(0)
    best = F.max(struct("count", xxhash64("node", "wanted"), "wanted"))
    return (
        neighbour_counts.join(labels, "node")
        .groupBy("node", "is_hub", "shard")
        .agg(
            best["wanted"].alias("wanted"),
            (best["count"] - F.max(local_count)).alias("gain"),
        )
        .filter(col("gain") > 0)
    )


def _apply_moves(
    labels: DataFrame,
    proposals: DataFrame,
    quotas: dict[tuple[int, int], int],
    shards: int,
) -> DataFrame:
    quota_matrix = [
        [quotas.get((a, b), 0) for b in range(shards)] for a in range(shards)
    ]
    quota_lookup = from_json(lit(json.dumps(quota_matrix)), "array<array<long>>")
    ranked = with_offsets(
        proposals.withColumn("loss", -col("gain")),
        ["shard", "wanted"],
        ["node"],
        first_by=["loss"],
    )
    accepted = ranked.filter(col("offset") < get(get(quota_lookup, "shard"), "wanted"))
    joined = labels.join(accepted.select("node", "wanted"), "node", "left")
    return joined.select("node", "is_hub", coalesce("wanted", "shard").alias("shard"))


def _assign_slots(
    nodes: DataFrame, labels: DataFrame, capacities: list[int], free_slots: list[int]
) -> DataFrame:
    """Assign each shard's first slots to its linked nodes and fill the rest with isolated nodes."""
    offset = col("offset")
    linked = with_offsets(labels, ["shard"], ["node"]).select(
        "node", "shard", offset.alias("slot")
    )
    end_offsets = lit(list(accumulate(free_slots)))
    isolated = (
        with_offsets(nodes.join(labels, "node", "left_anti"), [], ["node"])
        .withColumn(
            "shard", array_size(F.filter(end_offsets, lambda end: end <= offset))
        )
        .withColumn(
            "slot", get(lit(capacities), "shard") - get(end_offsets, "shard") + offset
        )
    )
    return linked.unionByName(isolated.select(linked.columns))
