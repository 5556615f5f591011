"""Tests for the nine dashboard measures against hand-computed values and a per-cell reference."""

import re
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support import assert_rows, landed, collect_sorted_rows, run_sql, write_crawl
from viewledger.plans.dashboard import charts, growth
from viewledger.plans.dashboard.cards import latest_counters
from viewledger.plans.dashboard.cards_sql import LATEST_COUNTERS
from viewledger.plans.dashboard.measures import MEASURES, VIDEO_GROWTH
from viewledger.plans.dashboard.slices import (
    REPORT,
    Page,
    dashboard_slices,
    evaluate_page,
)
from viewledger.plans.star.build import open_star
from viewledger.sources.warehouse import Warehouse


def build_star_schema(spark, crawl):
    return open_star(crawl, Warehouse(spark))


@pytest.fixture(scope="module")
def one_channel(tmp_path_factory):
    days = ["20240928", "20240929", "20241001"]
    totals = [("1000", "100", "2"), ("1250", "103", "2"), ("1900", "101", "3")]
    # Duration in seconds, followed by views/likes/comments for each day.
    videos = {
        "v1": (300, "100/10/1", "150/12/1", "220/15/2"),
        "v2": (301, "900/50/5", "1100/55/6", "1500/70/9"),
        "v3": (900, None, None, "180/8/0"),
        "v4": (None, None, None, None),
        "v5": (3601, None, "40/1/0", None),
    }
    counters = ("video_view_count", "video_like_count", "video_comment_count")
    return write_crawl(
        tmp_path_factory.mktemp("one_channel"),
        channel_overview=[
            landed(
                day,
                channel_id="c",
                view_count=views,
                subscriber_count=subscribers,
                video_count=video_count,
            )
            for day, (views, subscribers, video_count) in zip(days, totals)
        ],
        all_videos=[
            landed(days[-1], video_id=video, playlist_id="uploads") for video in videos
        ],
        video_details=[
            landed(day, video_id=video, video_duration=seconds)
            | dict(zip(counters, snapshot.split("/")))
            for video, (seconds, *snapshots) in videos.items()
            for day, snapshot in zip(days, snapshots)
            if snapshot
        ],
    )


def test_cards_do_not_forward_fill_values(spark, one_channel):
    cards_df = latest_counters(spark, one_channel).drop("last_date")
    assert_rows(cards_df, [(101, 3, 1900, 93, 11)])


def test_views_per_video_uses_shared_first_and_last_dates(spark, one_channel):
    assert_rows(charts.view_per_video(spark, one_channel), [(900, 4, 225.0)])
    expected = [
        ("1. <=5m", 120, 1, 120.0),
        ("2. 5m-15m", 780, 2, 390.0),
        ("5. >60m", None, 1, None),
    ]
    assert_rows(charts.view_per_video_by_duration(spark, one_channel), expected)


def test_growth_spans_date_gaps_and_keeps_negative_deltas(spark, one_channel):
    channel_df = growth.channel_daily_growth(spark, one_channel)
    assert_rows(
        channel_df.select(channel_df.columns[3:]),
        [(0, 0, 0), (250, 3, 0), (650, -2, 1)],
    )
    videos_df = growth.like_comment_per_day(spark, one_channel)
    assert_rows(
        videos_df.select("like_per_day", "comment_per_day"), [(0, 0), (8, 1), (25, 4)]
    )


def test_date_filter_shifts_first_date(spark, one_channel):
    page = Page(["duration_group"], dates="d_date >= '2024-09-29'")
    cells_df = evaluate_page(build_star_schema(spark, one_channel), page)
    expected = [
        ("1. <=5m", 650, 70.0),
        ("2. 5m-15m", 650, 290.0),
        ("5. >60m", 650, -40.0),
    ]
    assert_rows(
        cells_df.select("duration_group", "view_per_day", "view_per_video"), expected
    )


def test_unfiltered_page_counts_video_seen_only_on_date_without_channel_snapshot(
    spark, tmp_path
):
    views = [("a", "20250101", "100"), ("a", "20250103", "200"), ("b", "20250102", "7")]
    crawl = write_crawl(
        tmp_path,
        channel_overview=[
            landed(day, channel_id="c") for day in ("20250101", "20250103")
        ],
        all_videos=[
            landed("20250103", video_id=video, playlist_id="uploads") for video in "ab"
        ],
        video_details=[
            landed(day, video_id=video, video_view_count=n) for video, day, n in views
        ],
    )
    page_df = evaluate_page(build_star_schema(spark, crawl), REPORT["by_length"])
    for chart_df in (page_df, charts.view_per_video_by_duration(spark, crawl)):
        assert_rows(
            chart_df.select("duration_group", "view_per_video"), [("1. <=5m", 50.0)]
        )


@pytest.fixture(scope="module")
def odd_star(spark, odd_crawl):
    return build_star_schema(spark, odd_crawl)


def total(facts, counter, day):
    values = [
        fact[counter]
        for fact in facts
        if fact.d_date == day and fact[counter] is not None
    ]
    return sum(values) if values else None


def compute_expected_cells(star, page):
    def collect_members(dim_df, key, condition):
        axes = [axis for axis in page.axes if axis in dim_df.columns]
        rows = dim_df.filter(condition or "true").collect()
        return {row[key]: tuple((axis, row[axis]) for axis in axes) for row in rows}

    dim_video_df = star["dim_video"].selectExpr(
        "*", "year(video_published_at) AS published_year"
    )
    video_attrs_df = dim_video_df.join(
        star["fact_video_detail"].select("video_id"), "video_id", "right"
    )
    dim_date_df = star["dim_date"].selectExpr("*", "quarter(d_date) AS quarter")
    channels = collect_members(star["dim_channel"], "channel_id", page.channels)
    dates = collect_members(dim_date_df, "d_date", page.dates)
    videos = collect_members(video_attrs_df, "video_id", page.videos)
    video_facts = star["fact_video_detail"].collect()
    channel_facts = sorted(
        star["fact_channel_overview"].collect(), key=lambda fact: fact[:2]
    )
    filtered_facts = [
        f for f in channel_facts if f.channel_id in channels and f.d_date in dates
    ]
    previous = {
        b: a for a, b in pairwise(filtered_facts) if a.channel_id == b.channel_id
    }
    facts_by_cell = defaultdict(list)
    for fact in filtered_facts:
        facts_by_cell[channels[fact.channel_id] + dates[fact.d_date]].append(fact)

    video_axes = [axis for axis in page.axes if axis in video_attrs_df.columns]
    filters_dates = page.channels or page.dates or len(video_axes) < len(page.axes)
    all_days = {
        fact.d_date for fact in (filtered_facts if filters_dates else video_facts)
    }

    def compute_growth(group, counter, days):
        group_facts = [
            f
            for f in video_facts
            if f.d_date in all_days and videos.get(f.video_id) == group
        ]
        totals = [
            (day, total(group_facts, counter, day))
            for day in sorted({f.d_date for f in group_facts})
        ]
        total_pairs = [(a, b) for (_, a), (day, b) in pairwise(totals) if day in days]
        return sum(b - a for a, b in total_pairs if None not in (a, b))

    counters = ("subscriber_count", "video_count", "view_count")
    for cell, facts in facts_by_cell.items():
        days = {fact.d_date for fact in facts}
        video_days = days if filters_dates else all_days
        period_video_facts = [fact for fact in video_facts if fact.d_date in video_days]
        fact_pairs = [(previous[fact], fact) for fact in facts if fact in previous]
        for group in set(videos.values()) or {()}:
            cell_video_facts = [
                fact
                for fact in period_video_facts
                if videos.get(fact.video_id) == group
            ]
            if group and not cell_video_facts:
                continue
            first, last = (
                total(cell_video_facts, "video_view_count", agg(days))
                for agg in (min, max)
            )
            views_per_video = None if cell_video_facts else 0.0
            if (first, last) != (None, None):
                views_per_video = ((last or 0) - (first or 0)) / len(
                    {fact.video_id for fact in cell_video_facts}
                )
            yield (
                *(dict(cell + group)[axis] for axis in page.axes),
                min(days),
                max(days),
                *(total(facts, counter, max(days)) for counter in counters),
                total(cell_video_facts, "video_like_count", max(days)),
                total(cell_video_facts, "video_comment_count", max(days)),
                *(
                    sum(b[c] - a[c] for a, b in fact_pairs if None not in (a[c], b[c]))
                    for c in counters
                ),
                views_per_video,
                compute_growth(group, "video_like_count", video_days),
                compute_growth(group, "video_comment_count", video_days),
            )


@pytest.mark.parametrize(
    "page",
    [
        Page(),
        Page(["d_date"], channels="channel_id IN ('ch', 'c4', 'c5')"),
        Page(
            ["year", "week"],
            dates="d_date <> '2024-12-30'",
            videos="video_duration > 300",
        ),
        Page(["playlist_title", "month"]),
        Page(["channel_id", "week"]),
        Page(["duration_group", "country", "year"]),
        Page(
            ["published_year", "quarter"],
            dates="quarter = 4",
            videos="published_year > 2019",
        ),
        Page(["country"], videos="false"),
        Page(["month"], channels="false"),
    ],
    ids=lambda page: "-".join(page.axes),
)
def test_page_matches_per_cell_reference(odd_star, page):
    assert_rows(evaluate_page(odd_star, page), compute_expected_cells(odd_star, page))


@pytest.mark.parametrize(
    "axes", [["channel_id", "playlist_id"], ["channel_id"], ["playlist_id"]]
)
def test_period_is_never_the_only_join_key(spark, odd_star, capsys, axes):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        evaluate_page(odd_star, Page(axes)).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"SortMergeJoin \[period#\d+\]", capsys.readouterr().out)


def test_rejects_unknown_axis(odd_star):
    with pytest.raises(ValueError, match="colour"):
        evaluate_page(odd_star, Page(["colour"]))


def test_report_includes_all_pages(spark, odd_crawl, odd_star):
    report_df = dashboard_slices(spark, odd_crawl)
    for name, page in REPORT.items():
        cells_df = report_df.filter(report_df.page == name)
        actual_df = cells_df.select(
            *page.axes, "first_date", "last_date", *MEASURES, *VIDEO_GROWTH
        )
        assert_rows(actual_df, compute_expected_cells(odd_star, page))
    columns, expected_cards = run_sql(odd_crawl, LATEST_COUNTERS)
    assert (
        collect_sorted_rows(report_df.filter("page = 'cards'").select(columns))
        == expected_cards
    )
