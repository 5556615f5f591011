"""Helpers for building test inputs and comparing results."""

import json
from datetime import UTC, datetime
from importlib import import_module
from importlib.util import find_spec
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.entities import ENTITIES
from viewledger.sources.crawl import LISTING_SCHEMA, PAGE_SCHEMA, landed_schema
from viewledger.sources.files import create_literal_df
from viewledger.sources.legacy_lake import LOG_ROW_COLUMNS, build_write_log_schema
from viewledger.sources.marks import WATERMARK_SCHEMA

SCHEMAS = {
    "api_pages": PAGE_SCHEMA,
    "lake_files": LISTING_SCHEMA,
    "lake_objects": build_write_log_schema(*LOG_ROW_COLUMNS),
    "load_checkpoints": WATERMARK_SCHEMA,
    **{entity.name: landed_schema(entity) for entity in ENTITIES},
}

_arrival_counter = count(1)


def parse_utc(text):
    """Parse an ISO string without a time zone as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def landed(day, **values):
    """Build a lake row for a crawl date with an auto-incrementing arrival number."""
    return {
        "arrival_no": next(_arrival_counter),
        "export_date": day,
        "landed_at": parse_utc(day),
    } | values


def page(page_id, endpoint, body, fetched_at="2025-01-06T01:00", **values):
    """Build an API page row. A list body is serialized as a valid response with those items."""
    body_text = json.dumps({"items": body}) if isinstance(body, list) else body
    row = {
        "page_id": page_id,
        "endpoint": endpoint,
        "request_key": "key",
        "body": body_text,
    }
    return row | {"fetched_at": parse_utc(fetched_at)} | values


def make_comment_thread(comment_id, updated_at):
    """Build a comment thread response item with only an ID and an update timestamp."""
    return {
        "id": comment_id,
        "snippet": {"topLevelComment": {"snippet": {"updatedAt": updated_at}}},
    }


def write_table(path, name, rows):
    """Write rows as one Parquet file with the schema of the named input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def write_crawl(folder, **tables):
    """Write a crawl folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_crawl(folder):
    """Return the rows of each table in a crawl folder, keyed by table name."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    return create_literal_df(spark, StructType.fromDDL(schema), rows)


def _plain(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def sort_rows(rows):
    """Return normalized row tuples, sorted by a null-safe key that ignores floats to tolerate rounding."""
    normalized_rows = [tuple(map(_plain, row)) for row in rows]
    return sorted(
        normalized_rows,
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def collect_sorted_rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    return sort_rows(row.values() for row in df.toArrow().to_pylist())


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(expected)
    ]
    assert actual == approx_expected


def run_sql(folder, query):
    """Run a DuckDB query against a crawl folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def get_reference_sql(job):
    """Return a job's reference query from its companion `_sql` module, or None if it has none."""
    sql_module = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


def assert_matches_sql(df, folder, query):
    """Assert that a DataFrame's columns and rows match the result of a SQL query."""
    columns, expected = run_sql(folder, query)
    assert df.columns == columns
    assert_rows(df, expected)
