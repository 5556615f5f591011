"""Data quality tests run after the star schema is rebuilt."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from viewledger.operators.joins import union_all

logger = logging.getLogger(__name__)

DIMENSION_BY_KEY = {
    "channel_id": "dim_channel",
    "d_date": "dim_date",
    "video_id": "dim_video",
}


class DataTestError(RuntimeError):
    """Raised when data tests fail after the star schema has been written."""


class PrimaryKey(NamedTuple):
    """A column that must pass the `unique` and `not_null` tests."""

    model: str
    column_name: str


class ForeignKey(NamedTuple):
    """A column that must pass the `relationships` test: non-null values must exist in `parent`."""

    model: str
    column_name: str
    parent: PrimaryKey


_PRIMARY_KEYS = {
    column: PrimaryKey(model, column) for column, model in DIMENSION_BY_KEY.items()
}
STAR_TESTS = (
    *_PRIMARY_KEYS.values(),
    *(
        ForeignKey("fact_channel_overview", column, _PRIMARY_KEYS[column])
        for column in ("d_date", "channel_id")
    ),
    *(
        ForeignKey("fact_video_detail", column, _PRIMARY_KEYS[column])
        for column in ("d_date", "video_id")
    ),
)


def run_data_tests(
    star: Mapping[str, DataFrame],
    constraints: Sequence[PrimaryKey | ForeignKey] = STAR_TESTS,
) -> DataFrame:
    """Return one row per test with `failures`, `passed` and the row count checked (`model_rows`).

    Each duplicate key counts as one failure however often it occurs; the other tests count rows.
    """
    results_df = union_all(
        _run_column_tests(star, constraint) for constraint in constraints
    )
    passed = (col("failures") == 0).alias("passed")
    return results_df.select(
        "model", "column_name", "test_name", "failures", passed, "model_rows"
    )


def _run_column_tests(
    star: Mapping[str, DataFrame], constraint: PrimaryKey | ForeignKey
) -> DataFrame:
    """Compute a column's test results and its model's row count from one set of value counts."""
    value, row_count = col("value"), col("count")
    value_counts_df = (
        star[constraint.model]
        .groupBy(col(constraint.column_name).alias("value"))
        .count()
    )
    if isinstance(constraint, PrimaryKey):
        failure_exprs = {
            "unique": when(value.isNotNull() & (row_count > 1), 1),
            "not_null": when(value.isNull(), row_count),
        }
    else:
        parent_keys_df = (
            star[constraint.parent.model]
            .select(constraint.parent.column_name)
            .toDF("parent")
        )
        value_counts_df = value_counts_df.join(
            parent_keys_df.distinct(), value == col("parent"), "left"
        )
        failure_exprs = {
            "relationships": when(value.isNotNull() & isnull("parent"), row_count)
        }

    count_exprs = {"model_rows": row_count, **failure_exprs}
    totals_df = value_counts_df.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )
    labels = {
        "model": lit(constraint.model),
        "column_name": lit(constraint.column_name),
    }
    return totals_df.unpivot("model_rows", None, "test_name", "failures").withColumns(
        labels
    )


def report_failures(results_df: DataFrame, strict: bool) -> None:
    """Log any failed tests in `results_df`. With `strict`, also raise `DataTestError`."""
    failed_tests = [
        f"{test.model}.{test.column_name} {test.test_name} ({test.failures})"
        for test in sorted(results_df.filter(~col("passed")).collect())
    ]
    if failed_tests:
        message = f"Failed data tests: {', '.join(failed_tests)}"
        logger.warning(message)
        if strict:
            raise DataTestError(message)
