"""Exact nearest neighbours by number of shared members.

A self-join on member pairs up all the groups that a member belongs to. That is cheap for most
members, but quadratic for a *hub*: a high-degree member that may belong to nearly all groups.
Instead of expanding hubs into pairs, each group stores its hubs in a bitmask, and the hubs that a
pair shares are the bitwise AND of its masks. Candidate pairs come from two sources:

- pairs that share a non-hub member, along with the number of such members they share;
- the top few neighbours by hubs alone, which are computed per mask rather than per group.

A mask holds the 63 highest-degree hubs. The score of a group's current n-th neighbour is its
pruning *threshold* (the `bar` column). Any remaining hub is expanded for a group only if a
neighbour found through it could still reach that threshold.

The cost is still quadratic when many groups overlap only on hubs and each has a different set of
them, because no threshold can then prune candidates without comparing them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    getbit,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from viewledger.operators.joins import find_hot_keys, salted_join
from viewledger.operators.ordered import number_rows
from viewledger.operators.ranking import top_n
from viewledger.sources.scratch import materialize

# A member that belongs to more than this many groups is a hub.
HUB_REACH = 64
_MASK_BITS = 63
_PAIR = ("group", "size", "hubs", "other_group", "other_size", "other_hubs")


def top_overlaps(memberships: DataFrame, n: int) -> DataFrame:
    """For each `group`, find the `n` other groups that share the most `member` values with it.

    Returns `group`, `rank_no`, `other_group`, `shared` and `jaccard`. Ties are broken by
    `other_group` in ascending order.
    """
    memberships = materialize(memberships.select("group", "member").dropna().distinct())
    hub_degrees = materialize(
        memberships.groupBy("member").count().filter(col("count") > HUB_REACH)
    )
    hubs = [
        row.member
        for row in hub_degrees.orderBy(desc("count"), "member").take(_MASK_BITS)
    ]
    bit = _hub_bit(hubs)
    profiles = materialize(
        memberships.groupBy("group").agg(
            count("*").alias("size"), bit_or(bit).alias("hubs")
        )
    )

    pairs = _find_non_hub_pairs(
        memberships.join(hub_degrees, "member", "left_anti"), profiles
    )
    if not hubs:
        return _top_n_pairs(pairs, n)

    pairs = materialize(pairs)
    top_pairs = materialize(_top_n_pairs(pairs, n))
    # Hub-only scores underestimate pairs that also share non-hub members. Such a pair is either
    # already in the top pairs with its true score, or correctly ranks below all of them.
    seats = _explode_hubs(profiles, len(hubs))
    delegates = materialize(
        _prefix_as_other(top_n(seats, ["hub", "kind"], ["group"], n + 1), "hub")
    )
    # Probe each group's lowest-degree hub first: it is cheapest and raises the pruning threshold.
    is_lowest_degree = bit_count("kind") == bit_count("hubs")
    for hub_filter in (is_lowest_degree, ~is_lowest_degree):
        hub_pairs = materialize(
            _hub_partners(
                _with_thresholds(seats.filter(hub_filter), top_pairs, n), delegates, n
            )
        )
        pairs = pairs.unionByName(hub_pairs)
        top_pairs = materialize(
            _top_n_pairs(
                _max_scores_per_pair(top_pairs.drop("rank_no").unionByName(hub_pairs)),
                n,
            )
        )
    if len(hubs) < _MASK_BITS:
        return top_pairs
    remaining_hubs = materialize(
        memberships.filter(bit == 0).join(hub_degrees, "member")
    )
    return _top_n_pairs(
        _rescore_with_remaining_hubs(pairs, top_pairs, remaining_hubs, profiles, n), n
    )


def _max_scores_per_pair(pairs: DataFrame) -> DataFrame:
    scores = [F.max(name).alias(name) for name in ("shared", "jaccard")]
    return pairs.groupBy("group", "other_group").agg(*scores)


def _top_n_pairs(pairs: DataFrame, n: int) -> DataFrame:
    top_pairs = top_n(pairs, ["group"], [desc("shared"), "other_group"], n)
    return top_pairs.select("group", "rank_no", "other_group", "shared", "jaccard")


def _score_pairs(pairs: DataFrame, non_hub_count: Column) -> DataFrame:
    """Compute each pair's overlap (`non_hub_count` plus shared hubs) and Jaccard similarity."""
    shared = non_hub_count + bit_count(col("hubs").bitwiseAND(col("other_hubs")))
    jaccard = shared / (col("size") + col("other_size") - shared)
    return pairs.select(
        "group", "other_group", shared.alias("shared"), jaccard.alias("jaccard")
    )


def _hub_bit(hubs: list[str]) -> Column:
    """Return a member's mask bit, or 0 if not in `hubs`. Higher-degree hubs get lower bits."""
    member = col("member")
    position = array_position(lit(hubs).cast("array<string>"), member).cast("int") - 1
    bit = call_function("shiftleft", lit(1).cast("long"), position)
    return when(member.isin(hubs), bit).otherwise(0)


def _prefix_as_other(rows: DataFrame, shared: str) -> DataFrame:
    """Prefix every column except the join key `shared` with `other_`, for use in a self-join."""
    return rows.toDF(
        *(name if name == shared else f"other_{name}" for name in rows.columns)
    )


def _find_non_hub_pairs(memberships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each pair that shares a non-hub member once, then emit it in both directions."""
    enriched = salted_join(memberships, profiles, ["group"], spread_by=["member"])
    pairs = enriched.join(_prefix_as_other(enriched, "member"), "member")
    pair_counts = (
        pairs.filter(col("group") < col("other_group")).groupBy(*_PAIR).count()
    )

    reversed_pair = struct(
        col("other_group").alias("group"), col("group").alias("other_group")
    )
    both_directions = inline(array(struct("group", "other_group"), reversed_pair))
    return _score_pairs(pair_counts, col("count")).select(
        both_directions, "shared", "jaccard"
    )


def _hub_partners(seats: DataFrame, delegates: DataFrame, n: int) -> DataFrame:
    """Return candidate pairs covering every top neighbour that shares only hubs with a group.

    Such a neighbour is found through the pair's lowest-degree shared hub. Only higher-degree hubs
    matter there, so groups with the same mask prefix up to that hub (`kind`) are equivalent. They
    rank by name, so `delegates` holds the first `n + 1` as representatives (one may be the probing
    group itself), and prefixes are compared instead of groups. The highest-degree hub has one
    prefix, the next at most two, and so on.

    A neighbour must also reach the group's threshold (`bar`). `seats` has one row per group and
    hub, and rows whose prefix has too few hubs to reach the threshold are pruned up front.
    """
    probes = seats.filter(bit_count("kind") >= col("bar"))
    prefixes = probes.groupBy("hub", "kind").agg(F.min("bar").alias("lowest_bar"))

    hot_keys = find_hot_keys(prefixes, ["hub"], HUB_REACH)
    candidates = salted_join(
        prefixes, delegates, ["hub"], spread_by=["kind"], hot=hot_keys
    )
    prefix_overlap = bit_count(col("kind").bitwiseAND(col("other_kind")))
    eligible = candidates.filter(prefix_overlap >= col("lowest_bar"))
    nearest = top_n(
        eligible, ["hub", "kind"], [prefix_overlap.desc(), "other_group"], n + 1
    )

    pairs = salted_join(probes, nearest, ["hub", "kind"], spread_by=["group"])
    return _score_pairs(pairs.filter(col("group") != col("other_group")), lit(0))


def _explode_hubs(profiles: DataFrame, hub_count: int) -> DataFrame:
    """Return one row per group and `hub`, with the mask prefix up to that hub as `kind`."""
    return (
        profiles.withColumn("hub", explode(sequence(lit(0), lit(hub_count - 1))))
        .filter(getbit("hubs", "hub") == 1)
        .withColumn("kind", expr(f"shiftleft(hubs, {_MASK_BITS} - hub)"))
    )


def _with_thresholds(profiles: DataFrame, top_pairs: DataFrame, n: int) -> DataFrame:
    thresholds = top_pairs.filter(col("rank_no") == n).select(
        "group", col("shared").alias("bar")
    )
    return profiles.join(thresholds, "group", "left").fillna({"bar": 1})


def _rescore_with_remaining_hubs(
    known_pairs: DataFrame,
    top_pairs: DataFrame,
    further: DataFrame,
    profiles: DataFrame,
    n: int,
) -> DataFrame:
    """Compute exact scores for pairs that could reach the threshold with the remaining hubs.

    `further` holds the memberships of the hubs that did not fit in the bitmask.
    """
    remaining_counts = further.groupBy("group").agg(count("*").alias("spare"))
    barred = (
        _with_thresholds(profiles, top_pairs, n)
        .join(remaining_counts, "group", "left")
        .fillna({"spare": 0})
    )
    barred = materialize(barred)
    eligible = known_pairs.join(barred, "group").filter(
        col("shared") + col("spare") >= col("bar")
    )
    new_pairs = _further_partners(further, barred)
    candidates = materialize(
        _max_scores_per_pair(eligible.select(new_pairs.columns).unionByName(new_pairs))
    )

    pair_key = ["group", "other_group"]
    other_members = further.select(col("group").alias("other_group"), "member")
    shared_hubs = candidates.join(further, "group").join(
        other_members, ["other_group", "member"], "left_semi"
    )
    shared = col("shared") + zeroifnull("count")
    jaccard = shared / (col("size") + col("other_size") - shared)
    return (
        candidates.join(shared_hubs.groupBy(*pair_key).count(), pair_key, "left")
        .join(profiles, "group")
        .join(_prefix_as_other(profiles, ""), "other_group")
        .select(*pair_key, shared.alias("shared"), jaccard.alias("jaccard"))
    )


def _further_partners(further: DataFrame, barred: DataFrame) -> DataFrame:
    """Return candidates covering neighbours whose rarest shared member is a hub outside the mask.

    Such a neighbour shares at most that hub and the group's higher-degree hubs, so their count
    must reach the threshold. `barred` holds the group profiles with their thresholds.
    """
    with_sort_key = further.withColumn("narrowness", -col("count"))
    ranked = number_rows(with_sort_key, ["group"], ["narrowness", "member"], "place")
    group_hubs = materialize(ranked.join(barred, "group"))
    probes = group_hubs.filter(bit_count("hubs") + col("place") >= col("bar"))
    others = _prefix_as_other(group_hubs, "member")
    hot_keys = find_hot_keys(probes, ["member"], HUB_REACH)
    pairs = salted_join(probes, others, ["member"], spread_by=["group"], hot=hot_keys)
    mask_overlap = bit_count(col("hubs").bitwiseAND(col("other_hubs")))
    eligible = pairs.filter(mask_overlap + least("place", "other_place") >= col("bar"))
    return _score_pairs(eligible.filter(col("group") != col("other_group")), lit(0))
