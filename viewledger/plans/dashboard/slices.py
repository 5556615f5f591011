"""Compute all nine measures, plus like and comment growth, for any slicers and chart axes.

Filters propagate along the star schema's relationships. Date filters apply to both fact tables.
Channel filters apply to the channel facts and, through them, to the dates, but never directly to
videos. Video filters apply only to the video facts. Without a date or channel selection, all video
facts are included, even those from days on which no channel was crawled.

The two fact tables are therefore never joined directly. Each is aggregated by its own axes, and
the results are joined on *period*: a cell of the date axes, identified by its first date.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    countDistinct,
    explode,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    sort_array,
    struct,
    zeroifnull,
)

from viewledger.functions.arithmetic import gain, safe_divide
from viewledger.functions.dates import date_hierarchy
from viewledger.operators.joins import (
    two_sided_salted_join,
    find_hot_keys,
    broadcast_join_days,
    salted_join,
    union_all,
)
from viewledger.plans.dashboard.measures import (
    CHANNEL_GROWTH,
    CHANNEL_LATEST,
    MEASURES,
    VIDEO_GROWTH,
    VIDEO_LATEST,
    VIDEO_TOTALS,
    sum_counters,
    with_growth,
)
from viewledger.plans.star.build import Star, open_star
from viewledger.session import map_concurrently
from viewledger.sources.scratch import materialize
from viewledger.sources.warehouse import Warehouse

_DATE_BOUND_COLUMNS = ["first_date", "last_date"]
_VALUE_COLUMNS = [*_DATE_BOUND_COLUMNS, *MEASURES, *VIDEO_GROWTH]
_DATE_SETS_PER_TASK = 100

# Each dimension's date column, and the prefix for its derived year, quarter, month and day columns.
_CALENDARS = {
    "dim_channel": ("published_at", "launched_"),
    "dim_date": ("d_date", ""),
    "dim_video": ("video_published_at", "published_"),
}


@dataclass(frozen=True)
class Page:
    """A chart definition: the dimension columns on its axes and an optional SQL filter per dimension.

    Both may also use calendar levels, such as `quarter`, `published_month` or `launched_year`.
    """

    axes: Sequence[str] = ()
    channels: str | None = None
    dates: str | None = None
    videos: str | None = None

    def axes_of(self, dimension: DataFrame) -> list[str]:
        """Return the axes that are columns of `dimension`."""
        return [axis for axis in self.axes if axis in dimension.columns]


REPORT = {
    "cards": Page(),
    "daily_trend": Page(["d_date"]),
    "monday_trend": Page(["d_date"], dates="weekday(d_date) = 0"),
    "by_length": Page(["duration_group"]),
    "curated_by_length": Page(
        ["duration_group"], videos="NOT playlist_title <=> 'Other'"
    ),
    "by_country_and_month": Page(["country", "year", "month"]),
}


def dashboard_slices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    report: Mapping[str, Page] = REPORT,
) -> DataFrame:
    """Compute and store every page of a report, and return all cells labelled by `page` name.

    Reads the stored star schema, building it first if given a crawl folder. An axis column is
    null on the pages that do not use it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    star = open_star(data_dir, warehouse)

    def write_page(name: str) -> DataFrame:
        cells = warehouse.replace_model(
            f"page_{name}", evaluate_page(star, report[name])
        )
        return cells.withColumn("page", lit(name))

    pages = map_concurrently(spark, write_page, report)
    axes = dict.fromkeys(axis for page in report.values() for axis in page.axes)
    return union_all(pages).select("page", *axes, *_VALUE_COLUMNS)


def evaluate_page(star: Star, page: Page) -> DataFrame:
    """Return one row per chart cell, with its axis values, first and last date, and measures.

    The dimension tables must have one row per key.
    """
    star = dict(star) | {
        name: star[name].withColumns(date_hierarchy(*calendar))
        for name, calendar in _CALENDARS.items()
    }
    channel_axes = page.axes_of(star["dim_channel"])
    date_axes = page.axes_of(star["dim_date"])
    video_axes = page.axes_of(star["dim_video"])
    if unknown_axes := set(page.axes).difference(channel_axes, date_axes, video_axes):
        raise ValueError(f"No dimension has the columns {sorted(unknown_axes)}.")

    channel_facts = _select_channel_facts(star, page)
    dates = channel_facts.select("d_date", "period").distinct()
    filter_dates = bool(page.dates or page.channels or date_axes or channel_axes)
    video_facts = _select_video_facts(star, page, dates, filter_dates)

    channel_cells = _aggregate_channel_cells(channel_facts, [*channel_axes, *date_axes])
    if channel_axes:
        channel_cells = materialize(channel_cells)
    video_groups = _aggregate_video_groups(video_facts, video_axes)
    # A side with no axes of its own has one row per period, so it is small enough to broadcast.
    if not video_axes:
        cells = broadcast_join_days(channel_cells, video_groups, "period", "left")
    elif not channel_axes:
        cells = broadcast_join_days(video_groups, channel_cells, "period")
    else:
        video_groups = materialize(video_groups)
        cells = two_sided_salted_join(
            channel_cells, video_groups, ["period"], channel_axes, ["video_group"]
        )
    cells = _with_video_totals(
        cells, col("dates") if filter_dates else map_keys("totals")
    )
    if channel_axes:
        # A cell covers only its own channels' dates, so subtract videos with no facts on those dates.
        absent_counts = _count_videos_without_facts(channel_cells, video_facts, dates)
        cells = salted_join(
            cells,
            absent_counts,
            ["dates", "video_group"],
            "left",
            spread_by=channel_axes,
        )
        cells = cells.withColumn("videos", col("videos") - coalesce("unseen", lit(0)))
    if video_axes:
        cells = cells.filter(col("videos") > 0)
    return _with_video_measures(cells, video_axes).select(*page.axes, *_VALUE_COLUMNS)


def _select_channel_facts(star: Star, page: Page) -> DataFrame:
    """Filter the channel facts by the page's slicers, and add the `period` and axis columns."""
    period_window = Window.partitionBy(*page.axes_of(star["dim_date"]))
    dates = star["dim_date"].filter(page.dates or "true")
    dates = dates.withColumn("period", F.min("d_date").over(period_window))
    facts = broadcast_join_days(star["fact_channel_overview"], dates, "d_date")
    if page.channels or page.axes_of(star["dim_channel"]):
        facts = facts.join(
            star["dim_channel"].filter(page.channels or "true"), "channel_id"
        )
    return facts


def _select_video_facts(
    star: Star, page: Page, dates: DataFrame, filter_dates: bool
) -> DataFrame:
    """Filter the video facts by the page's slicers, and add the `video_group` key.

    The key is a struct of the period and the video axes, so that null fields compare equal.
    """
    axes = page.axes_of(star["dim_video"])
    facts = star["fact_video_detail"]
    if filter_dates:
        facts = broadcast_join_days(facts, dates, "d_date")
    else:
        facts = facts.withColumn("period", dates.agg(F.min("period")).scalar())
    if page.videos or axes:
        facts = facts.join(star["dim_video"], "video_id", "left").filter(
            page.videos or "true"
        )
    return facts.withColumn("video_group", struct("period", *axes))


def _aggregate_channel_cells(facts: DataFrame, axes: list[str]) -> DataFrame:
    """Compute each cell's six channel measures and its sorted array of distinct `dates`."""
    growth_sums = [F.sum(name).alias(name) for name in CHANNEL_GROWTH]
    growth_df = with_growth(facts, ["channel_id"], CHANNEL_GROWTH).withColumn(
        "day", col("d_date")
    )
    daily_totals = growth_df.groupBy(*axes, "period", "day").agg(
        *sum_counters(CHANNEL_LATEST), *growth_sums
    )
    return daily_totals.groupBy(*axes, "period").agg(
        sort_array(collect_list("day")).alias("dates"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        *(max_by(name, "day").alias(name) for name in CHANNEL_LATEST),
        *growth_sums,
    )


def _aggregate_video_groups(facts: DataFrame, axes: list[str]) -> DataFrame:
    """Compute the distinct `videos` count and a map of `totals` by date, per period and video group."""
    group_keys = ["period", "video_group"]
    daily_totals = facts.groupBy(*group_keys, *axes, "d_date").agg(
        *sum_counters(VIDEO_TOTALS)
    )
    entry = struct("d_date", struct(*VIDEO_TOTALS, *VIDEO_GROWTH))
    totals_map = map_from_entries(collect_list(entry)).alias("totals")
    video_counts = facts.groupBy(*group_keys).agg(
        countDistinct("video_id").alias("videos")
    )
    return (
        with_growth(daily_totals, axes, VIDEO_GROWTH)
        .groupBy(*group_keys)
        .agg(totals_map)
        .join(video_counts, group_keys)
    )


def _with_video_totals(cells: DataFrame, dates: Column) -> DataFrame:
    """Replace `totals` with its values on each cell's first and last date and growth over `dates`."""
    totals = col("totals")

    def sum_growth(name: str) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            dates, zero, lambda acc, day: acc + zeroifnull(totals[day][name])
        )

    boundary_columns = {
        "at_first": totals[col("first_date")],
        "at_last": totals[col("last_date")],
    }
    growth_columns = {name: zeroifnull(sum_growth(name)) for name in VIDEO_GROWTH}
    return cells.withColumns(boundary_columns | growth_columns).drop("totals")


def _with_video_measures(cells: DataFrame, axes: list[str]) -> DataFrame:
    """Add the video axes, and derive the three video measures from each cell's first and last totals."""
    first_totals = col("at_first")
    last_totals = col("at_last")
    return cells.withColumns(
        {
            **{axis: col("video_group")[axis] for axis in axes},
            **{name: last_totals[name] for name in VIDEO_LATEST},
            "view_per_video": safe_divide(
                gain(last_totals["views"], first_totals["views"]), col("videos")
            ),
        }
    )


def _count_videos_without_facts(
    cells: DataFrame, facts: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count the videos with no facts on any of a cell's `dates`, per date set and video group.

    Cells and videos are both reduced to their distinct date sets. A video's set is compared with a
    cell's only if it is missing both the cell's first and last date, which is rare.
    """
    seen_dates = sort_array(collect_list("d_date")).alias("seen")
    video_dates = facts.groupBy("period", "video_group", "video_id").agg(seen_dates)
    video_date_sets = video_dates.groupBy("period", "video_group", "seen").count()
    cell_date_sets = cells.select("dates", *_DATE_BOUND_COLUMNS).distinct()

    # Both lookup tables have at most one row per date, each holding an array of dates.
    period_dates = dates.groupBy("period").agg(collect_list("d_date").alias("lasts"))
    date_ranges = cell_date_sets.groupBy("last_date").agg(
        collect_set("first_date").alias("firsts")
    )
    missing_last_date = broadcast_join_days(
        video_date_sets, period_dates, "period"
    ).withColumn("last_date", explode(array_except("lasts", "seen")))
    missing_both_dates = broadcast_join_days(
        missing_last_date, date_ranges, "last_date"
    ).withColumn("first_date", explode(array_except("firsts", "seen")))

    # Most cells span the full date range, so salt that skewed join key across many tasks.
    hot_keys = find_hot_keys(cell_date_sets, _DATE_BOUND_COLUMNS, _DATE_SETS_PER_TASK)
    candidates = salted_join(
        cell_date_sets,
        missing_both_dates,
        _DATE_BOUND_COLUMNS,
        spread_by=["dates"],
        hot=hot_keys,
    )
    disjoint_df = candidates.filter(~arrays_overlap("dates", "seen"))
    return disjoint_df.groupBy("dates", "video_group").agg(
        F.sum("count").alias("unseen")
    )
