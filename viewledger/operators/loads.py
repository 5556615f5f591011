"""Strategies for loading a batch into a stored table.

Every write is atomic, so an interruption never leaves a key partially loaded. No strategy deletes
keys that are missing from the batch, and all of them create the table if it does not exist.
"""

import operator
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from viewledger.functions.hashing import row_hash
from viewledger.operators.history import scd2_from_changes
from viewledger.operators.joins import find_hot_keys, salted_join
from viewledger.operators.layout import PartitionStats, can_write_in_place
from viewledger.operators.ranking import keep_last
from viewledger.operators.repeats import RepeatedKeys
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.tables import StoredTable

# Up to this many partitions, each task can write to all of them without creating small files.
_FEW_PARTITIONS = 4


class CardinalityError(ValueError):
    """Raised when multiple batch rows match one target row and there is no tiebreaker."""


def to_staging_schema(
    rows: DataFrame, columns: Sequence[str], *carried: str
) -> DataFrame:
    """Select `columns` cast to strings, their `row_hash`, and the `carried` columns unchanged."""
    string_df = rows.selectExpr(
        *(f"cast(`{name}` AS string)" for name in columns), *carried
    )
    return string_df.select(*columns, row_hash(columns).alias("row_hash"), *carried)


def append_missing(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    within: Column | None = None,
) -> None:
    """Append the batch rows whose key is not in the table. Keys must be unique in `batch`.

    `within` is a predicate on the key that every batch row satisfies, such as a time range. It
    enables file skipping when scanning the existing keys.
    """
    target = table.read() if within is None else table.read().filter(within)
    new_rows = batch.join(target, list(key), "left_anti")
    table.append(
        new_rows.hint("rebalance", table.partition_by)
        if table.partition_by
        else new_rows
    )


def upsert(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    partitions: Collection[str] | None = None,
    dedup_order: Sequence[str] = (),
    stats: PartitionStats | None = None,
) -> None:
    """Upsert the batch by key, overwriting existing values even with nulls.

    If `partitions` lists the batch's partitions, no others are read or written. If `dedup_order`
    is given, the batch is deduplicated to the last row per key in that order. Passing `stats`
    avoids scanning the batch to choose the file layout.
    """

    def merge_rows(target: DataFrame, source: DataFrame) -> DataFrame:
        return target.join(source.select(*key), list(key), "left_anti").unionByName(
            source
        )

    _merge_and_write(table, batch, key, partitions, dedup_order, stats, merge_rows)


def upsert_in_order(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    order_col: str,
    partitions: Collection[str] | None = None,
    dedup_order: Sequence[str] = (),
    stats: PartitionStats | None = None,
) -> None:
    """Upsert the batch, keeping the existing or new row with the highest `order_col` per key.

    Keys must be unique in `batch` unless `dedup_order` is given, as in `upsert`. The result does
    not depend on how rows are split into batches or on the order in which those are loaded. Each
    side is joined to only the key and ordering columns of the other.
    """

    def merge_rows(target: DataFrame, source: DataFrame) -> DataFrame:
        retained = _against(
            target, source, key, order_col, _is_unknown_or_less, "left_anti"
        )
        upserts = _against(source, target, key, order_col, operator.le, "left_anti")
        return retained.unionByName(upserts)

    _merge_and_write(table, batch, key, partitions, dedup_order, stats, merge_rows)


def append_in_order(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    order_col: str,
    within: Column | None = None,
) -> None:
    """Load the batch, keeping the existing or new row with the lowest `order_col` per key.

    Keys must be unique in `batch`. This usually only appends, like `append_missing`. A partition
    is rewritten only if the batch contains an earlier row for one of its keys.
    """
    target = table.read() if within is None else table.read().filter(within)
    earlier_rows = _against(batch, target, key, order_col, operator.lt, "left_semi")
    partition = (
        col(table.partition_by).cast("string") if table.partition_by else lit("")
    )
    stale_partitions = [
        name for (name,) in earlier_rows.select(partition).distinct().collect()
    ]
    if stale_partitions:
        retained = _against(
            table.read(stale_partitions),
            batch,
            key,
            order_col,
            operator.gt,
            "left_anti",
        )
        table.replace_partitions(retained.unionByName(earlier_rows))
    append_missing(table, batch, key, within)


def recompute_keys(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Replace the rows for the batch's keys with `recompute(existing_rows, batch_keys)`.

    Rows for other keys are not recomputed, and unaffected buckets are not read.
    """
    batch_keys = materialize(batch.select(*key).distinct())
    partitions = table.partitions_of(batch_keys)
    target = table.read(partitions)
    unchanged, affected = (
        target.join(batch_keys, list(key), how) for how in ("left_anti", "left_semi")
    )
    rows = unchanged.unionByName(recompute(affected, batch_keys).select(target.columns))
    if partitions is None:
        table.replace(rows)
    else:
        table.replace_partitions(rows)
    delete_materialized(batch_keys)


def _is_unknown_or_less(own: Column, rival: Column) -> Column:
    return own.isNull() | (own < rival)


def _against(
    rows: DataFrame,
    rivals: DataFrame,
    key: Sequence[str],
    order_col: str,
    compare: Callable[[Column, Column], Column],
    how: str,
) -> DataFrame:
    """Semi- or anti-join `rows` to `rivals` on `key` and a comparison of their `order_col`."""
    rivals = rivals.select(
        *(col(name).alias(f"_rival_{name}") for name in (*key, order_col))
    )
    same_key = [col(name) == col(f"_rival_{name}") for name in key]
    return rows.join(
        rivals, [*same_key, compare(col(order_col), col(f"_rival_{order_col}"))], how
    )


def _merge_and_write(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    partitions: Collection[str] | None,
    dedup_order: Sequence[str],
    stats: PartitionStats | None,
    merge_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Write `merge_rows(target, batch)`, which must preserve rows whose key occurs only once.

    When `partitions` is given, those rows bypass ranking and merging. Existing ones are already
    partitioned and are never shuffled; new ones are shuffled only to avoid many small files.
    """

    def dedup_and_merge(target: DataFrame, source: DataFrame) -> DataFrame:
        return merge_rows(
            target, keep_last(source, key, dedup_order) if dedup_order else source
        )

    target = table.read(partitions)
    if partitions is None:
        table.replace(dedup_and_merge(target, batch))
        return
    duplicate_keys = RepeatedKeys(key, target, batch)
    merged = dedup_and_merge(
        duplicate_keys.contested(target), duplicate_keys.contested(batch)
    )
    new_rows = duplicate_keys.lone(batch)
    partition_col = table.partition_by
    if len(partitions) <= _FEW_PARTITIONS:
        rows = merged.unionByName(new_rows)
    elif can_write_in_place(batch, partition_col, stats):
        rows = merged.hint("rebalance", partition_col).unionByName(new_rows)
    else:
        # Rebalancing writes few files per partition and still splits large ones across tasks.
        rows = merged.unionByName(new_rows).hint("rebalance", partition_col)
    table.replace_partitions(duplicate_keys.lone(target).unionByName(rows))


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent hash of the DataFrame's distinct rows."""
    (digest,) = rows.distinct().agg(F.hex(bit_xor(xxhash64("*")))).first()
    return digest or "empty"


def merge(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    strict: bool = False,
    label: str = "",
) -> None:
    """Merge an unordered batch into the table, like SQL `MERGE`.

    The table's `load_action` and `match_count` columns record the outcome for each row. A target
    row is `kept` if it has no match and `updated` if it has exactly one. Multiple matches are a
    `conflict`, which leaves the row unchanged or, if `strict`, fails the load before any write.
    Every unmatched batch row is `inserted`, even if its key is duplicated or null.

    A merge is not idempotent by itself. If `label` matches that of the last merge, it is skipped.
    """
    if label and label == table.label():
        return
    key, columns = list(key), batch.columns
    target = table.read().select(*key, struct(*columns).alias("stored"))
    source = batch.groupBy(*key).agg(
        count("*").alias("match_count"), F.min(struct(*columns)).alias("offered")
    )
    joined = target.join(source, key, "left").fillna({"match_count": 0})
    matches = col("match_count")
    if strict and (
        conflict := joined.filter(matches > 1).select(*key, matches).first()
    ):
        raise CardinalityError(
            f"Several batch rows match one stored row: {conflict.asDict()}"
        )

    action = (
        when(matches == 0, "kept").when(matches == 1, "updated").otherwise("conflict")
    )
    resolved_row = when(matches == 1, col("offered")).otherwise(col("stored"))
    existing = joined.withColumns({"outcome": resolved_row, "load_action": action})
    unmatched = salted_join(
        batch, target.select(*key), key, "left_anti", spread_by=columns
    )
    inserted = unmatched.withColumns(
        {"load_action": lit("inserted"), "match_count": lit(0)}
    )
    merged = existing.select("outcome.*", "load_action", "match_count").unionByName(
        inserted
    )
    table.replace(merged, label=label)


def append_whole_files(
    table: StoredTable,
    batch: DataFrame,
    key: str,
    file_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Append the batch, rejecting every file that contains a primary key violation.

    `file_cols` identifies a row's source file, and `order_col` must be unique in the batch. A row
    conflicts if its key is already in the table or in an earlier batch row. Returns one row per
    file with `file_rows`, `clashing_rows` and `first_clash` (the first conflicting key).
    """
    earliest = batch.groupBy(key).agg(F.min(order_col).alias(order_col))
    valid_rows = earliest.join(table.read(), key, "left_anti").select(
        order_col, lit(True).alias("_ok")
    )
    is_conflict = col("_ok").isNull()
    file_stats = materialize(
        batch.join(valid_rows, order_col, "left")
        .groupBy(*file_cols)
        .agg(
            count("*").alias("file_rows"),
            count_if(is_conflict).alias("clashing_rows"),
            min_by(key, when(is_conflict, col(order_col))).alias("first_clash"),
        )
    )
    valid_files = file_stats.filter(col("clashing_rows") == 0)
    hot_keys = find_hot_keys(file_stats, file_cols, counted_in="file_rows")
    table.append(
        salted_join(
            batch,
            valid_files,
            file_cols,
            "left_semi",
            spread_by=[order_col],
            hot=hot_keys,
        )
    )
    return file_stats


def merge_history(
    table: StoredTable,
    changes: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    order_cols: Sequence[str],
) -> None:
    """Merge `changes`, each with a `start_date`, into an SCD Type 2 table.

    Each version keeps the `order_cols` of the row that opened it, so it can represent all the
    rows it covers. Replayed rows fall within their matching version and have no effect.
    Only keys present in `changes` are recomputed.
    """
    columns = [*key, *tracked_cols, *order_cols, "start_date"]

    def build_history(rows: DataFrame) -> DataFrame:
        versions = scd2_from_changes(
            rows.select(columns), key, tracked_cols, order_cols
        )
        return versions.withColumn("row_hash", row_hash([*key, *tracked_cols]))

    def apply_changes(existing: DataFrame, _: DataFrame) -> DataFrame:
        return build_history(
            changes.select(columns).unionByName(existing.select(columns))
        )

    if table.folders():
        recompute_keys(table, changes, key, apply_changes)
    else:
        table.replace(build_history(changes))
