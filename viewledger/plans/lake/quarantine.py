"""Quarantine input that cannot be loaded. Writes are idempotent, so each record is stored once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, to_json, when
from pyspark.sql.types import IntegerType, StringType, StructType

from viewledger.entities import Entity
from viewledger.functions.casts import utc_time
from viewledger.sources.crawl import PAGE_SCHEMA
from viewledger.sources.pages import get_failed_pages
from viewledger.sources.scratch import materialize, delete_materialized
from viewledger.sources.tables import StoredTable
from viewledger.sources.warehouse import Warehouse

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def rejection_reason(entity: Entity) -> Column:
    """Return the reason an entity's row cannot be staged, or null if the row is valid."""
    id_columns = [name for name in entity.key if name != entity.updated_at]
    reasons = [when(col(name).isNull(), "null_key") for name in id_columns]
    if entity.updated_at:
        reasons.append(
            when(utc_time(entity.updated_at).isNull(), "unreadable_update_time")
        )
    return coalesce(*reasons)


def page_quarantine(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table that holds raw failed pages and their failure reasons."""
    schema = (
        StructType(list(PAGE_SCHEMA))
        .add("export_date", StringType())
        .add("reason", StringType())
        .add("error_code", IntegerType())
        .add("error_reason", StringType())
    )
    return warehouse.quarantine("pages", schema)


def row_quarantine(warehouse: Warehouse, entity: Entity) -> StoredTable:
    """Return the quarantine table that holds an entity's rejected rows as JSON, with reasons."""
    schema = StructType.fromDDL("export_date string, reason string, row string")
    return warehouse.quarantine(entity.staging_name, schema)


def quarantine_pages(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Quarantine the failed pages in `parsed`."""
    append_to_quarantine(
        page_quarantine(warehouse), get_failed_pages(parsed), ["page_id"]
    )


def quarantine_rows(warehouse: Warehouse, entity: Entity, df: DataFrame) -> None:
    """Quarantine an entity's rows that have a `rejection_reason`, serialized as JSON."""
    rejected_df = df.filter(rejection_reason(entity).isNotNull()).select(
        "export_date",
        rejection_reason(entity).alias("reason"),
        to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("row"),
    )
    append_to_quarantine(row_quarantine(warehouse, entity), rejected_df, ["row"])


def append_to_quarantine(
    table: StoredTable, rejected_df: DataFrame, key_columns: list[str]
) -> None:
    """Append records not yet quarantined. Skip the write if there are none, as in most runs."""
    new_df = materialize(
        rejected_df.dropDuplicates(key_columns).join(
            table.read(), key_columns, "left_anti"
        )
    )
    if not new_df.isEmpty():
        table.append(new_df)
    delete_materialized(new_df)
