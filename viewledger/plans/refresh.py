"""Daily warehouse refresh job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from viewledger.entities import ENTITIES
from viewledger.operators.joins import union_all
from viewledger.plans.staging.ingest import ingest
from viewledger.plans.star.build import CURRENT_STAR, rebuild_star
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.warehouse import MODELS, STAGING, Warehouse

# The column that is summed as a model's control total.
_CONTROL_TOTALS = {
    "fact_channel_overview": "view_count",
    "fact_video_detail": "video_view_count",
    "dim_video": "video_duration",
}


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest crawled pages into the lake and staging, then rebuild and test the star schema.

    The star schema is replaced only after all seven staging tables are loaded. Its dimensions have
    one row per key. Returns one row per table with its row count, control total and test failures.
    With `strict`, a failed test fails the job after all tables are written.

    The job is idempotent: rerunning after a complete or partial run never loses or duplicates data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ingest(CrawlFolder(spark, data_dir), warehouse, ENTITIES)
    star, test_results = rebuild_star(warehouse, CURRENT_STAR, strict)

    stats = [
        _summarize_table(STAGING, entity.name, warehouse.staging(entity).read())
        for entity in ENTITIES
    ]
    stats += [_summarize_table(MODELS, name, df) for name, df in star.items()]
    by_table = test_results.groupBy(col("model").alias("table_name"))
    failures = by_table.agg(F.sum("failures").alias("failures"))
    return union_all(stats).join(failures, "table_name", "left")


def _summarize_table(layer: str, name: str, df: DataFrame) -> DataFrame:
    total = (
        F.sum(_CONTROL_TOTALS[name])
        if name in _CONTROL_TOTALS
        else lit(None).cast("long")
    )
    return df.agg(
        lit(name).alias("table_name"),
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        total.alias("total"),
    )
