"""Ingest rows into the warehouse's lake from response pages or historical crawls."""

from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewledger.entities import Entity
from viewledger.functions.casts import utc_time
from viewledger.operators.joins import union_all
from viewledger.operators.ranking import drop_exact_duplicates
from viewledger.operators.repeats import RepeatedKeys
from viewledger.plans.lake.quarantine import quarantine_pages
from viewledger.session import map_concurrently, run_concurrently
from viewledger.sources.lake import LakeTable, arrival_order, collect_distinct_days
from viewledger.sources.marks import is_after_watermark
from viewledger.sources.pages import flatten, parse_entity_pages
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.warehouse import Warehouse


def find_missing_rows(
    lake: LakeTable,
    df: DataFrame,
    days: Collection[str],
    in_place: bool = False,
    repeats: RepeatedKeys | None = None,
) -> DataFrame:
    """Return the deduplicated rows of `df` that are not yet in the lake. `days` must cover `df`.

    Rows are keyed by their arrival order columns. Appending the result therefore completes a
    partial write, and a second crawl of a day adds to the first.

    Only rows that may be duplicates or already stored are shuffled. With `in_place`, those rows
    are then rebalanced by day, for callers that write the result without another shuffle. Pass
    `repeats`, the duplicate keys across incoming and existing rows, to avoid scanning for them.
    """
    key_columns = arrival_order(df)
    existing_df = lake.read(days)
    repeats = repeats or RepeatedKeys(key_columns, df, existing_df)
    deduplicated_df = drop_exact_duplicates(repeats.contested(df), key_columns)
    new_df = deduplicated_df.join(
        repeats.contested(existing_df), key_columns, "left_anti"
    )
    return repeats.lone(df).unionByName(
        _rebalance_by_day(new_df) if in_place else new_df
    )


def land(
    warehouse: Warehouse,
    offers: Mapping[Entity, DataFrame],
    days: Collection[str],
    in_place: Collection[Entity] = (),
    repeats: RepeatedKeys | None = None,
) -> None:
    """Append each entity's new rows to the lake, with the current time as `landed_at`.

    `days` must cover all incoming rows. One shuffle rebalances them by day, except for `in_place`
    entities. If given, `repeats` must cover the incoming and existing rows of all entities.
    """
    spark = warehouse.spark
    lakes = {entity: warehouse.lake(entity) for entity in offers}
    new_dfs = {
        entity: find_missing_rows(lakes[entity], df, days, entity in in_place, repeats)
        for entity, df in offers.items()
    }
    materialized_dfs = []
    if warehouse.landings.current(list(days)) and not _has_guaranteed_new_rows(
        offers, repeats
    ):
        # This may be a rerun, which must be a no-op. Materialize the new rows to check whether
        # there are any without recomputing them for the write.
        materialized_dfs = map_concurrently(spark, materialize, new_dfs.values())
        new_dfs = {
            entity: df
            for entity, df in zip(new_dfs, materialized_dfs)
            if not df.isEmpty()
        }
    if new_dfs and days:
        landed_at = _next_landing_time(warehouse)
        # Record the landing first, so loads find the rows even if this run fails after the write.
        warehouse.landings.advance((day, landed_at) for day in days)

        def append_new_rows(entity: Entity) -> None:
            timestamped_df = new_dfs[entity].withColumn("landed_at", lit(landed_at))
            lakes[entity].append(
                timestamped_df
                if entity in in_place
                else _rebalance_by_day(timestamped_df)
            )

        map_concurrently(spark, append_new_rows, new_dfs)
    delete_materialized(*materialized_dfs)


def land_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    tables: Sequence[Entity],
    marks: Mapping[str, datetime],
) -> None:
    """Parse pages once, add their rows to the lake and quarantine the pages that failed.

    If `marks` has a row watermark for a table, rows last updated at or before it are skipped as
    already seen. Rows without a key or a valid update time are landed, for the load to quarantine.
    """
    parsed_pages = parse_entity_pages(pages, *tables).persist()
    try:
        incoming_dfs = {
            entity: _filter_new_rows(parsed_pages, entity, marks) for entity in tables
        }
        days = collect_distinct_days(parsed_pages)
        with _find_duplicate_pages(
            warehouse, parsed_pages, tables, days
        ).stored() as repeats:
            steps = [
                partial(land, warehouse, incoming_dfs, days, repeats=repeats),
                partial(quarantine_pages, warehouse, parsed_pages),
            ]
            run_concurrently(warehouse.spark, steps)
    finally:
        parsed_pages.unpersist()


def to_lake_rows(flattened_df: DataFrame) -> DataFrame:
    """Add the lake's arrival order columns to rows parsed from pages."""
    return flattened_df.withColumnRenamed("page_id", "arrival_no").withColumn(
        "from_page", lit(True)
    )


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "export_date")


def _find_duplicate_pages(
    warehouse: Warehouse,
    parsed_pages: DataFrame,
    tables: Sequence[Entity],
    days: Collection[str],
) -> RepeatedKeys:
    """Find pages that are duplicated or already in the lake. Only their rows can be duplicates."""
    incoming_df = to_lake_rows(parsed_pages)
    lake_dfs = (warehouse.lake(entity).read(days) for entity in tables)
    existing_ids = union_all(
        df.filter("from_page").select("arrival_no") for df in lake_dfs
    )
    page_id = col("arrival_no")
    min_id, max_id = incoming_df.agg(F.min(page_id), F.max(page_id)).first()
    in_range = page_id.between(min_id, max_id) | page_id.isNull()
    return RepeatedKeys(
        ["arrival_no"], incoming_df, rivals=existing_ids, within=in_range
    )


def _has_guaranteed_new_rows(
    offers: Mapping[Entity, DataFrame], repeats: RepeatedKeys | None
) -> bool:
    """Return whether any row is known to be missing from the lake, stopping at the first match."""
    return repeats is not None and any(
        not repeats.lone(df).isEmpty() for df in offers.values()
    )


def _filter_new_rows(
    parsed_pages: DataFrame, entity: Entity, marks: Mapping[str, datetime]
) -> DataFrame:
    df = to_lake_rows(flatten(parsed_pages, entity))
    if watermark := marks.get(entity.row_mark):
        updated_at = utc_time(entity.updated_at)
        df = df.filter(updated_at.isNull() | is_after_watermark(updated_at, watermark))
    return df


def _next_landing_time(warehouse: Warehouse) -> datetime:
    """Return the current time, adjusted to follow all earlier landings in case of clock skew."""
    now = datetime.now(UTC)
    last_landed_at = warehouse.landings.newest()
    return (
        max(now, last_landed_at + timedelta(microseconds=1)) if last_landed_at else now
    )
