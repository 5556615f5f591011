"""Parse API response pages and flatten their items into table rows.

A page is *valid* if its body is one well-formed JSON object with an `items` array and no `error`.
"""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    get_json_object,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from viewledger.entities import ENTITIES, Entity, Field, FieldType
from viewledger.functions.dates import date_to_date_key, to_utc_date
from viewledger.functions.durations import duration_seconds

# Composite key of a request. Its response may span multiple pages.
REQUEST_KEY_COLUMNS = ("endpoint", "request_key")
# Composite key of a flattened row. Sorting by it gives the fetch order.
POSITION_COLUMNS = ("page_id", "item_no", "reply_no")

ID_ONLY_PATHS = {"id": StringType()}

_SENTINEL_TOKEN = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def get_item_paths(entities: Iterable[Entity]) -> dict[str, DataType]:
    """Map each JSON path the entities read from an item to its type. `[]` marks an array."""
    return {
        (
            f"{entity.nested_in}[].{field.path}" if entity.nested_in else field.path
        ): field.json_type
        for entity in entities
        for field in entity.fields
    }


def _build_struct_type(paths: Mapping[str, DataType]) -> StructType:
    paths_by_field: dict[str, dict[str, DataType]] = {}
    for path, leaf_type in paths.items():
        head, _, rest = path.partition(".")
        paths_by_field.setdefault(head, {})[rest] = leaf_type
    struct = StructType()
    for head, subpaths in paths_by_field.items():
        data_type = subpaths[""] if "" in subpaths else _build_struct_type(subpaths)
        struct.add(
            head.removesuffix("[]"),
            ArrayType(data_type) if head.endswith("[]") else data_type,
        )
    return struct


def _parse_body(response_schema: StructType) -> Column:
    """Parse `body` in an array between two sentinels, since `from_json` ignores trailing text.

    The sentinels hold a random token, so a body that closes the array early cannot forge them.
    """
    element_schema = StructType(list(response_schema)).add("seal", StringType())
    wrapper_schema = (
        StructType()
        .add("responses", ArrayType(element_schema))
        .add("corrupt", StringType())
    )
    sentinel = f'{{"seal":"{_SENTINEL_TOKEN}"}}'
    wrapped_json = concat(
        lit(f'{{"responses":[{sentinel},'), "body", lit(f",{sentinel}]}}")
    )
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_single_json_object(parsed: Column) -> Column:
    leading, response, trailing = (
        get(parsed["responses"], index) for index in range(3)
    )
    has_sentinels = (leading["seal"] == _SENTINEL_TOKEN) & (
        trailing["seal"] == _SENTINEL_TOKEN
    )
    return parsed["corrupt"].isNull() & has_sentinels & response.isNotNull()


def parse_pages(
    pages_df: DataFrame, paths: Mapping[str, DataType] = ID_ONLY_PATHS
) -> DataFrame:
    """Add `export_date`, `items`, `next_token` and `reason`, which is null for a valid page.

    Items contain only the given paths, which avoids parsing unused fields. `body` is retained
    only for failed pages.
    """
    envelope_schema = (
        StructType().add("error", StringType()).add("nextPageToken", StringType())
    )
    response_schema = StructType(list(envelope_schema)).add(
        "items", ArrayType(_build_struct_type(paths))
    )

    # The generator blocks predicate pushdown, so each body is parsed once, not once per filter.
    parsed_df = pages_df.withColumn(
        "parsed", explode(array(_parse_body(response_schema)))
    )
    response = get("parsed.responses", 1)

    # A type mismatch also marks a record as corrupt. Only pages that fail the first parse are
    # reparsed without their items, to distinguish type mismatches from malformed JSON.
    is_json = _is_single_json_object(col("parsed")) | _is_single_json_object(
        _parse_body(envelope_schema)
    )
    is_blank = col("body").isNull() | col("body").rlike(r"\A[ \t\r\n]*\z")
    failure_reason = when(response["error"].isNotNull(), "api_error")
    failure_reason = failure_reason.when(response["items"].isNull(), "no_items")
    classified_df = parsed_df.withColumns(
        {
            "export_date": date_to_date_key(to_utc_date("fetched_at")),
            "items": response["items"],
            "next_token": response["nextPageToken"],
            "reason": when(is_json, failure_reason)
            .when(is_blank, "empty")
            .otherwise("malformed"),
        }
    )
    return classified_df.withColumn(
        "body", expr("if(reason IS NULL, NULL, body)")
    ).drop("parsed")


def parse_entity_pages(pages_df: DataFrame, *entities: Entity) -> DataFrame:
    """Parse the pages for these entities, skipping the endpoints of the other entities."""
    skipped_endpoints = {entity.endpoint for entity in ENTITIES} - {
        entity.endpoint for entity in entities
    }
    return parse_pages(
        pages_df.filter(~col("endpoint").isin(sorted(skipped_endpoints))),
        get_item_paths(entities),
    )


def get_valid_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that passed validation."""
    return parsed_df.filter(col("reason").isNull())


def get_failed_pages(parsed_df: DataFrame) -> DataFrame:
    """Return failed pages with their bodies and, for API errors, the error code and reason."""
    error_body = when(col("reason") == "api_error", col("body"))
    error_columns = {
        "error_code": get_json_object(error_body, "$.error.code").try_cast("int"),
        "error_reason": get_json_object(error_body, "$.error.errors[0].reason"),
    }
    failed_df = parsed_df.filter(col("reason").isNotNull())
    return failed_df.withColumns(error_columns).drop("items", "next_token")


def _extract_field(field: Field) -> Column:
    value = col(f"row.{field.path}")
    if field.kind is FieldType.DURATION:
        value = duration_seconds(value)
    if field.default is not None:
        value = coalesce(value, lit(field.default))
    return value.alias(field.name)


def flatten(parsed_df: DataFrame, entity: Entity, **extra_paths: str) -> DataFrame:
    """Flatten valid pages into entity rows: `POSITION_COLUMNS`, the payload and `export_date`.

    Duplicate pages produce duplicate rows. Each keyword argument adds a column from a path in
    the item. For a reply, the item is its parent thread.
    """
    pages_df = get_valid_pages(parsed_df).filter(col("endpoint") == entity.endpoint)
    items_df = pages_df.select(
        "page_id", "export_date", posexplode("items").alias("item_no", "item")
    )
    if entity.nested_in:
        rows_df = items_df.select(
            "*", posexplode(f"item.{entity.nested_in}").alias("reply_no", "row")
        )
    else:
        rows_df = items_df.withColumns({"reply_no": lit(0), "row": col("item")})
    extra_columns = [
        col(f"item.{path}").alias(name) for name, path in extra_paths.items()
    ]
    return rows_df.select(
        *POSITION_COLUMNS,
        *map(_extract_field, entity.fields),
        "export_date",
        *extra_columns,
    )
