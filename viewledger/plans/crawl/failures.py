"""Crawl failure reports: failed pages, broken pagination chains and requests to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from viewledger.functions.dates import date_to_date_key, to_utc_date
from viewledger.operators.graphs.paths import shortest_path_lengths
from viewledger.operators.joins import find_hot_keys, salted_join, union_all
from viewledger.plans.lake.quarantine import page_quarantine, quarantine_pages
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.pages import REQUEST_KEY_COLUMNS, get_valid_pages, parse_pages
from viewledger.sources.scratch import materialize
from viewledger.sources.warehouse import Warehouse

_REQUEST_DAY_KEY = [*REQUEST_KEY_COLUMNS, "export_date"]


def quarantine_failed_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine failed pages with their response bodies and report why each one failed.

    `reason` is `empty`, `malformed`, `api_error` or `no_items`. `items_kept` counts the items that
    the same request successfully returned that day, which distinguishes a complete failure from
    a partial one.
    """
    parsed = materialize(parse_pages(CrawlFolder(spark, data_dir).pages()))
    warehouse = Warehouse(spark, warehouse_dir)
    quarantine_pages(warehouse, parsed)

    failed = page_quarantine(warehouse).read()
    page_sizes = get_valid_pages(parsed).select(
        "page_id", *_REQUEST_DAY_KEY, size("items").alias("size")
    )
    item_counts = (
        page_sizes.distinct()
        .groupBy(*_REQUEST_DAY_KEY)
        .agg(F.sum("size").alias("items_kept"))
    )
    report = salted_join(
        failed, item_counts, _REQUEST_DAY_KEY, "left", spread_by=["page_id"]
    )
    return report.fillna({"items_kept": 0}).select(
        "page_id",
        *REQUEST_KEY_COLUMNS,
        "reason",
        "error_code",
        "error_reason",
        "items_kept",
    )


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages missing from each day's crawl so that the crawler can retry only those.

    A page is missing if it was requested or referenced by a valid page's next token, and no valid
    page for that request and day has its token. `cause` is the last failure reason, or
    `not_fetched`. A pagination chain belongs to the day it started, even if it runs past midnight.
    """
    raw_pages = CrawlFolder(spark, data_dir).pages()
    parsed = _with_chain_start_date(parse_pages(raw_pages), raw_pages)
    pages = parsed.select(
        "page_id", *_REQUEST_DAY_KEY, "page_token", "next_token", "reason"
    ).distinct()

    attempt = struct("page_token", "page_id", "reason")
    next_page_ref = struct(
        col("next_token").alias("page_token"),
        lit(None).cast("long").alias("page_id"),
        lit(None).cast("string").alias("reason"),
    )
    has_next_page = col("reason").isNull() & col("next_token").isNotNull()
    token_refs = when(has_next_page, array(attempt, next_page_ref)).otherwise(
        array(attempt)
    )
    token_stats = (
        pages.select(*_REQUEST_DAY_KEY, inline(token_refs))
        .groupBy(*_REQUEST_DAY_KEY, "page_token")
        .agg(
            count("page_id").alias("attempts"),
            count("reason").alias("failures"),
            coalesce(max_by("reason", "page_id"), lit("not_fetched")).alias("cause"),
        )
    )
    return token_stats.filter(col("failures") == col("attempts")).drop("failures")


def _with_chain_start_date(parsed: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Set `export_date` to the request's latest chain start date as of the fetch time, if any."""
    first_pages = raw_pages.filter(isnull("page_token")).withColumn(
        "day", to_utc_date("fetched_at")
    )
    daily_starts = first_pages.groupBy(*REQUEST_KEY_COLUMNS, "day").agg(
        F.min("fetched_at").alias("start")
    )
    # A request has one start per day, so the list size is bounded by the number of days.
    starts = daily_starts.groupBy(*REQUEST_KEY_COLUMNS).agg(
        collect_list("start").alias("starts")
    )
    hot_keys = find_hot_keys(raw_pages, REQUEST_KEY_COLUMNS)
    pages = salted_join(
        parsed, starts, REQUEST_KEY_COLUMNS, "left", spread_by=["page_id"], hot=hot_keys
    )
    chain_start = array_max(
        F.filter("starts", lambda start: start <= col("fetched_at"))
    )
    return pages.withColumn(
        "export_date",
        date_to_date_key(to_utc_date(coalesce(chain_start, "fetched_at"))),
    )


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each request's valid pages by following pagination tokens to detect gaps.

    `page_no` is null for pages after a missing page, and `reaches_end` is false for pages before
    one. Chains can be of any length and may contain branches or cycles.
    """
    valid_pages = get_valid_pages(parse_pages(CrawlFolder(spark, data_dir).pages()))
    pages = materialize(
        valid_pages.select(
            "page_id", *REQUEST_KEY_COLUMNS, "page_token", "next_token"
        ).distinct()
    )
    is_first = col("page_token").isNull()
    is_last = col("next_token").isNull()

    # Most requests return a single page, which has no token to follow or join on.
    is_single_page = is_first & is_last
    paginated = pages.filter(~is_single_page)
    from_start, to_end = _token_distances(paginated)
    for distances, token_col in ((from_start, "page_token"), (to_end, "next_token")):
        paginated = salted_join(
            paginated,
            distances,
            [*REQUEST_KEY_COLUMNS, token_col],
            "left",
            spread_by=["page_id"],
        )

    return union_all([paginated, pages.filter(is_single_page)]).select(
        "page_id",
        *REQUEST_KEY_COLUMNS,
        when(is_first, 1)
        .otherwise(col("pages_before") + 1)
        .cast("int")
        .alias("page_no"),
        (is_last | col("pages_after").isNotNull()).alias("reaches_end"),
    )


def _token_distances(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum `pages_before` per `page_token` and `pages_after` per `next_token`.

    Each page is an edge from its token to the next. A null token marks the start, or the end when
    the edges are reversed, so one shortest-path search over both directions gives both distances.
    """
    forward = pages.select(*REQUEST_KEY_COLUMNS, lit(True), "page_token", "next_token")
    backward = pages.select(
        *REQUEST_KEY_COLUMNS, lit(False), "next_token", "page_token"
    )
    edges = forward.union(backward).toDF(
        *REQUEST_KEY_COLUMNS, "forward", "parent", "node"
    )
    distances = shortest_path_lengths(
        edges.dropna(subset="node"), [*REQUEST_KEY_COLUMNS, "forward"]
    )
    return (
        distances.filter("forward")
        .drop("forward")
        .toDF(*REQUEST_KEY_COLUMNS, "page_token", "pages_before"),
        distances.filter("NOT forward")
        .drop("forward")
        .toDF(*REQUEST_KEY_COLUMNS, "next_token", "pages_after"),
    )
