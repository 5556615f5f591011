"""Build the star schema tables, together or individually. Each table is fully overwritten."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewledger.entities import ENTITIES
from viewledger.functions.durations import duration_group
from viewledger.operators import checks
from viewledger.plans.staging.incremental import run_incremental_load
from viewledger.plans.staging.tables import Staging, StoredStaging, open_staging
from viewledger.plans.star import models
from viewledger.plans.star.data_tests import (
    DIMENSION_BY_KEY,
    report_failures,
    run_data_tests,
)
from viewledger.session import map_concurrently
from viewledger.sources.warehouse import DAILY_MODELS, Warehouse, open_lake

type Model = Callable[[Staging], DataFrame]
type Star = Mapping[str, DataFrame]

# Dimensions keep every version of a key, so the uniqueness tests report attribute changes.
ALL_VERSIONS_STAR: dict[str, Model] = {
    "dim_channel": models.channel_variants,
    "dim_date": models.snapshot_dates,
    "dim_video": models.video_variants,
    "fact_channel_overview": models.channel_facts,
    "fact_video_detail": models.video_facts,
}
# Dimensions have one row per key to avoid fan-out when joined to facts.
CURRENT_STAR = ALL_VERSIONS_STAR | {
    "dim_channel": models.current_channels,
    "dim_video": models.current_videos,
}
STAR_TABLES = tuple(CURRENT_STAR)


def store_models(
    staging: Staging, warehouse: Warehouse, definitions: Mapping[str, Model]
) -> Star:
    """Overwrite the given models concurrently and return the stored tables by name."""

    def store_model(name: str) -> DataFrame:
        model_df = definitions[name](staging)
        # Stored snapshots are partitioned by date. Other inputs would write a file per task and date.
        if name in DAILY_MODELS and not isinstance(staging, StoredStaging):
            model_df = model_df.hint("rebalance", "d_date")
        return warehouse.replace_model(name, model_df)

    return dict(
        zip(definitions, map_concurrently(warehouse.spark, store_model, definitions))
    )


def rebuild_star(
    warehouse: Warehouse, definitions: Mapping[str, Model], strict: bool = False
) -> tuple[Star, DataFrame]:
    """Rebuild the star schema from stored staging and test it. Failed tests do not block writes.

    Returns the tables by name and the stored test results. With `strict`, a failed test raises
    after everything is written, so the scheduler marks the run as failed.
    """
    warehouse.create_namespace()
    star = store_models(StoredStaging(warehouse), warehouse, definitions)
    results_df = warehouse.replace_model("test_results", run_data_tests(star))
    report_failures(results_df, strict)
    return star, results_df


def read_star(warehouse: Warehouse, table_names: Sequence[str] = STAR_TABLES) -> Star:
    """Read the given tables for the dashboard, adding `duration_group` to `dim_video`.

    Raises `ValueError` if a dimension has duplicate keys, since joins would double-count facts.
    """
    star = {name: warehouse.model(name).read() for name in table_names}
    for key, name in DIMENSION_BY_KEY.items():
        if name in star and (
            duplicate := checks.find_duplicate_values(star[name], key).first()
        ):
            raise ValueError(
                f"{name} repeats {key} {duplicate.value!r}; run refresh_warehouse."
            )
    if "dim_video" in star:
        duration_group_expr = duration_group("video_duration")
        star["dim_video"] = star["dim_video"].withColumn(
            "duration_group", duration_group_expr
        )
    return star


def open_star(
    data_dir: str, warehouse: Warehouse, table_names: Sequence[str] = STAR_TABLES
) -> Star:
    """Read the star schema from `data_dir`, or build it in `warehouse` if any table is missing."""
    source = Warehouse(warehouse.spark, data_dir)
    if all(source.model(name).exists() for name in table_names):
        return read_star(source, table_names)
    definitions = {name: CURRENT_STAR[name] for name in table_names}
    return store_models(open_staging(warehouse.spark, data_dir), warehouse, definitions)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Update staging, rebuild the three dimensions and two facts, and return the ten test results.

    The dimensions keep every version of a key, so a renamed channel or a video whose duration
    changed fails the `unique` test. The daily run keeps only the latest version. With `strict`, a
    failed test fails the job after all tables are written.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_entities = [entity for entity in ENTITIES if entity.updated_at is None]
    run_incremental_load(open_lake(spark, data_dir), warehouse, source_entities)
    _, results_df = rebuild_star(warehouse, ALL_VERSIONS_STAR, strict)
    return results_df


def _rebuild_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    name: str,
    model: Model,
) -> DataFrame:
    staging = open_staging(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return store_models(staging, warehouse, {name: model})[name]


def dim_channel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the channel dimension: name, description, launch date and country.

    Each channel has one row per distinct combination of these attributes in its history.
    """
    return _rebuild_model(
        spark, data_dir, warehouse_dir, "dim_channel", models.channel_variants
    )


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension from the days on which channels were crawled.

    It is not a dense calendar, and `week` is the week of the month.
    """
    return _rebuild_model(
        spark, data_dir, warehouse_dir, "dim_date", models.snapshot_dates
    )


def dim_video(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the video dimension: publish date, text, playlist and duration.

    Each video has one row per distinct duration in its history. The playlist title defaults to
    `Other` for videos that are not in a known curated playlist.
    """
    return _rebuild_model(
        spark, data_dir, warehouse_dir, "dim_video", models.video_variants
    )


def dim_video_latest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the video dimension with exactly one row per video, including its duration group.

    Only the latest duration is kept, so joins to facts do not fan out.
    """
    return _rebuild_model(
        spark, data_dir, warehouse_dir, "dim_video", models.current_videos
    )


def fact_channel_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the channel facts: views, subscribers and videos per channel and day.

    Counts that are not plain digits become null and the row is kept. Missing dates are not filled.
    """
    return _rebuild_model(
        spark, data_dir, warehouse_dir, "fact_channel_overview", models.channel_facts
    )


def fact_video_detail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the video facts: views, likes and comments per video and day.

    Facts with no matching video or date dimension row are kept so relationship tests report them.
    """
    return _rebuild_model(
        spark, data_dir, warehouse_dir, "fact_video_detail", models.video_facts
    )


def fact_comment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed table of current comments from their append-only version history.

    `version_count` is 1 for a comment with no observed edits.
    """
    return _rebuild_model(
        spark, data_dir, warehouse_dir, "fact_comment", models.comment_facts
    )
