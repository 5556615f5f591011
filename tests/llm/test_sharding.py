import random
from collections import Counter, defaultdict

from tests.llm.support import random_text, table, with_conflicting_columns
from viewledger.llm.sharding import assign_shards, compute_move_quotas, shard_documents


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_colocates_duplicate_texts_and_assigns_slots_to_edge_case_rows(spark):
    rows = [(n, f"copy {n % 12}" if n < 50 else f"text {n}") for n in range(400)]
    rows += [
        rows[0],
        rows[60],
        (None, "x"),
        (None, None),
        (500, None),
        (501, ""),
        (502, ""),
    ]
    rows += [(503, random_text(1, 50_000))]
    docs = with_conflicting_columns(
        table(spark, rows), "row", "place", "shard", "_rank"
    )
    sharded = shard_documents(docs, 7).collect()
    assert_balanced_and_contiguous(sharded, 7)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert {(row.row, row.place, row["_rank"]) for row in sharded} == {("mine",) * 3}
    shards_by_text = defaultdict(set)
    for row in sharded:
        shards_by_text[row.text].add(row.shard)
    assert all(
        len(shards) == 1 for text, shards in shards_by_text.items() if text is not None
    )


def test_skewed_group_fills_shard_and_assignment_is_deterministic(spark):
    docs = table(spark, [(n, "hot" if n % 3 == 0 else f"text {n}") for n in range(300)])
    sharded = shard_documents(docs, 10).collect()
    assert_balanced_and_contiguous(sharded, 10)
    assert (
        max(Counter(row.shard for row in sharded if row.text == "hot").values()) == 30
    )
    assert sorted(shard_documents(docs.repartition(5), 10).collect()) == sorted(sharded)


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(3)
    edge_rows = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(200) for _ in range(4)
    ]
    nodes = spark.range(200).toDF("node")
    edges = table(spark, edge_rows, "a long, b long")

    def count_cut_edges(max_passes):
        sharded = assign_shards(nodes, edges, 4, max_passes).collect()
        assert_balanced_and_contiguous(sharded, 4)
        shard_by_node = {row.node: row.shard for row in sharded}
        return sum(shard_by_node[a] != shard_by_node[b] for a, b in edge_rows)

    assert count_cut_edges(4) < 0.5 * count_cut_edges(0)


def test_quotas_prefer_swaps_and_respect_capacity():
    quotas, spare_capacity = compute_move_quotas(
        {(0, 1): 5, (1, 0): 2, (2, 1): 4}, [0, 1, 0]
    )
    assert (quotas, spare_capacity) == ({(0, 1): 3, (1, 0): 2}, [1, 0, 0])


def test_quotas_reuse_capacity_freed_by_moves():
    assert compute_move_quotas({(0, 1): 2, (1, 2): 2}, [0, 0, 2]) == (
        {(0, 1): 2, (1, 2): 2},
        [2, 0, 0],
    )


def test_empty_table(spark):
    assert shard_documents(table(spark, []), 40).collect() == []
