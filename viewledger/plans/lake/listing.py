"""Report on the lake's contents from the object store listing, without opening any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    lit,
    when,
)

from viewledger.entities import ENTITY_BY_NAME
from viewledger.functions.dates import date_key_to_date, to_utc_date
from viewledger.functions.paths import extract_file_date_key, top_folder
from viewledger.operators.ordered import number_rows
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.marks import INITIAL_WATERMARK


def lake_scan_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Parquet files that were modified after their table's watermark and need loading.

    `export_date` is the date in the file name, if any. `load_order` numbers the files within each
    bucket and table in key order, which is also date order.
    """
    crawl = CrawlFolder(spark, data_dir)
    watermarks = dict.fromkeys(ENTITY_BY_NAME, INITIAL_WATERMARK) | crawl.marks()
    table_name = top_folder("file_key")
    # Other folders, even similarly named ones, get a null watermark, which filters out their files.
    watermark = coalesce(
        *(when(table_name == name, watermarks[name]) for name in ENTITY_BY_NAME)
    )
    is_new = col("file_key").endswith(".parquet") & (col("last_modified") > watermark)
    new_files = (
        crawl.listing()
        .filter(is_new)
        .withColumn("table_name", table_name)
        .drop("size_bytes")
    )
    numbered_files = number_rows(
        new_files, ["bucket_name", "table_name"], ["file_key"], "load_order"
    )
    return numbered_files.select(
        "bucket_name",
        "file_key",
        "table_name",
        extract_file_date_key("file_key").alias("export_date"),
        "last_modified",
        col("load_order").cast("int"),
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each bucket's folders for size, date coverage, gaps, late files and unexpected objects.

    `stray_objects` counts objects that are not Parquet files named with a valid date. A file is
    late if it was written on a later UTC day than the one in its name.
    """
    listing = CrawlFolder(spark, data_dir).listing()
    objects = listing.withColumn(
        "day", date_key_to_date(extract_file_date_key("file_key"))
    )
    expected_days = datediff(F.max("day"), F.min("day")) + 1
    return objects.groupBy("bucket_name", top_folder("file_key").alias("folder")).agg(
        count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        (count("*") - count("day")).alias("stray_objects"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        coalesce(expected_days - countDistinct("day"), lit(0)).alias("missing_days"),
        count_if(to_utc_date("last_modified") > col("day")).alias("late_files"),
    )
