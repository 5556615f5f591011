"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import math

import pytest

from tests.support import assert_rows, landed, collect_sorted_rows, run_sql, write_crawl
from viewledger.plans.reports import estimates
from viewledger.plans.shared_sql import DURATION_GROUP, VIDEO_FACTS


@pytest.fixture(params=["large_crawl", "odd_crawl"])
def crawl(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def test_distinct_commenters(spark, crawl):
    query = """
        SELECT channel_id, (comment_updated_at[:8] || '01')::DATE AS month_start, count(*),
               count(DISTINCT comment_author_channel_id)
        FROM video_comments WHERE comment_author_channel_id IS NOT NULL
        GROUP BY ROLLUP (channel_id, month_start)"""
    exact = index_by_first_two_columns(run_sql(crawl, query)[1])
    estimated = index_by_first_two_columns(
        collect_sorted_rows(estimates.approx_distinct_commenters(spark, crawl))
    )
    assert estimated.keys() == exact.keys()
    for group, (row_count, author_count) in exact.items():
        assert estimated[group] == (
            row_count,
            pytest.approx(author_count, rel=0.05, abs=1),
        )


def test_view_quantiles(spark, crawl):
    query = f"""
        SELECT d_date, {DURATION_GROUP}, list(video_view_count ORDER BY video_view_count)
        FROM {VIDEO_FACTS} WHERE video_view_count IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_first_two_columns(run_sql(crawl, query)[1])
    estimated = index_by_first_two_columns(
        collect_sorted_rows(estimates.approx_view_quantiles(spark, crawl))
    )
    assert estimated.keys() == exact.keys()
    for group, (views,) in exact.items():
        count, *quantiles = estimated[group]
        assert count == len(views)
        for rank, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = math.floor((rank - 0.01) * count)
            high = math.ceil((rank + 0.01) * count)
            assert value in views[max(low - 1, 0) : high]


def test_quantiles_preserve_18_digit_precision(spark, tmp_path):
    views = 10**18 - 1
    rows = [landed("20250101", video_id="v", video_view_count=str(views))]
    result_df = estimates.approx_view_quantiles(
        spark, write_crawl(tmp_path, video_details=rows)
    )
    assert_rows(result_df.select("views_p50", "views_p99"), [(views, views)])


def test_most_commented(spark, crawl):
    query = """
        SELECT export_date, video_id, sum(count(*)) OVER (PARTITION BY export_date), count(*)
        FROM video_comments GROUP BY 1, 2"""
    exact = index_by_first_two_columns(run_sql(crawl, query)[1])
    estimated = index_by_first_two_columns(
        collect_sorted_rows(estimates.approx_most_commented(spark, crawl))
    )
    assert {
        key
        for key, (daily_total, count) in exact.items()
        if count >= 0.01 * daily_total
    } <= estimated.keys()
    for key, values in estimated.items():
        daily_total, count = exact[key]
        assert count >= 0.005 * daily_total
        assert values == (daily_total, pytest.approx(count, abs=0.005 * daily_total))
