"""Tests for the ML models: holdout accuracy and recovery of known patterns in synthetic data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, landed, collect_sorted_rows, run_sql, write_crawl
from viewledger.plans.learning.forecast import forecast_video_views
from viewledger.plans.learning.segments import segment_videos
from viewledger.plans.learning.topics import comment_topics
from viewledger.plans.shared_sql import LATEST_VIDEO_FACTS, VIDEO_FACTS

HELD_OUT_GAINS_SQL = f"""
WITH facts AS (SELECT *, max(d_date) OVER () - 7 AS cutoff FROM {VIDEO_FACTS})
SELECT video_id, max(video_view_count) FILTER (d_date = cutoff) AS views,
       max(video_view_count) FILTER (d_date = cutoff + 7) - views
FROM facts GROUP BY 1
HAVING views IS NOT NULL AND count(video_view_count) FILTER (d_date < cutoff) > 0
"""
FEATURES_SQL = f"""
SELECT video_id, ln(video_view_count), ln((video_like_count + 1) / video_view_count),
       ln((video_comment_count + 1) / video_view_count)
FROM {LATEST_VIDEO_FACTS} WHERE video_view_count > 0 AND video_like_count + video_comment_count >= 0
"""


def test_forecast_beats_constant_baseline_on_holdout_week(
    spark, large_crawl, warehouse
):
    forecast_df = forecast_video_views(spark, large_crawl, warehouse.root).dropna()
    gains = np.array(
        collect_sorted_rows(forecast_df.select("actual_gain", "predicted_gain"))
    )
    actual, predicted = np.log1p(gains.clip(0)).T
    mae = np.abs(predicted - actual).mean()
    assert mae < 0.5 * np.abs(actual - np.median(actual)).mean()
    assert_rows(warehouse.model("forecast_error").read(), [(len(actual), float(mae))])


def test_forecast_learns_growth_decay_from_two_weeks_of_history(spark, tmp_path):
    rows = [
        landed(f"202501{day:02}", video_id=f"v{n}", video_view_count=str(int(views)))
        for n in range(300)
        for day in range(1, 15)
        for views in [1000 * 1.03**n * (1 - 0.9**day)]
    ]
    forecast_df = forecast_video_views(spark, write_crawl(tmp_path, video_details=rows))
    actual, predicted = np.log1p(
        collect_sorted_rows(forecast_df.select("actual_gain", "predicted_gain"))
    ).T
    mae = np.abs(predicted - actual).mean()
    linear_baseline_mae = np.log((0.9 - 0.9**7) / 6 * 7 / (0.9**7 - 0.9**14))
    assert mae < 0.5 * np.abs(actual - np.median(actual)).mean()
    assert mae < 0.6 * linear_baseline_mae


def test_forecast_covers_videos_with_dirty_data(spark, tmp_path):
    # Synthetic data with spiking, decreasing and missing counters, and invalid publish timestamps.
    rng = random.Random(7)
    rows = [
        landed(
            f"202501{rng.randint(1, 20):02}",
            video_id=f"v{rng.randrange(40)}",
            video_view_count=rng.choice(["0", "5", "900", "9" * 18, "N/A", None]),
            published_at=rng.choice(
                ["2024-01-01T00:00:00Z", "2030-01-01T00:00:00Z", "", None]
            ),
        )
        for _ in range(2000)
    ]
    crawl = write_crawl(tmp_path, video_details=rows + rows[:100])
    forecast_df, (_, expected) = forecast_video_views(spark, crawl), run_sql(
        crawl, HELD_OUT_GAINS_SQL
    )
    assert expected
    assert_rows(forecast_df.drop("predicted_gain"), expected)
    assert all(
        0 <= predicted < np.inf for *_, predicted in collect_sorted_rows(forecast_df)
    )


def test_facts_after_cutoff_do_not_leak_into_forecast(spark, medium_crawl, tmp_path):
    rows = pq.read_table(f"{medium_crawl}/video_details.parquet").to_pylist()
    # Overwrite the holdout week with synthetic values.
    overrides = {"video_view_count": "1", "published_at": "2001-01-01T00:00:00Z"}
    rows = [
        row | overrides if row["export_date"] > "20241229" else row
        for row in rows[::-1]
    ]
    original, altered = (
        collect_sorted_rows(forecast_video_views(spark, crawl).drop("actual_gain"))
        for crawl in (medium_crawl, write_crawl(tmp_path, video_details=rows))
    )
    assert original == altered != []


def test_forecast_extrapolates_linearly_without_training_data(spark, tmp_path):
    views_by_day = {"20250101": "100", "20250103": "120"}
    rows = [
        landed(day, video_id="v", video_view_count=views)
        for day, views in views_by_day.items()
    ]
    crawl = write_crawl(tmp_path, video_details=rows)
    assert_rows(
        forecast_video_views(spark, crawl, held_out_days=0), [("v", 120, None, 70.0)]
    )


def compute_inertia(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def lloyd_kmeans(points, rng):
    centroids = rng.choice(points, 5, replace=False)
    for _ in range(50):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == n].mean(axis=0) for n in set(labels)])
    return labels


def test_segments_are_near_optimal_and_deterministic(spark, medium_crawl):
    rows = collect_sorted_rows(segment_videos(spark, medium_crawl))
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = (features - features.mean(0)) / features.std(0)
    rng = np.random.default_rng(0)
    best_inertia = min(
        compute_inertia(points, lloyd_kmeans(points, rng)) for _ in range(100)
    )
    assert set(labels) == {0, 1, 2, 3, 4}
    assert compute_inertia(points, labels) < 1.2 * best_inertia
    assert collect_sorted_rows(segment_videos(spark, medium_crawl)) == rows


def test_segments_cover_videos_with_all_counters(spark, odd_crawl):
    _, expected = run_sql(odd_crawl, FEATURES_SQL)
    assert_rows(segment_videos(spark, odd_crawl).drop("segment_no"), expected)


def test_videos_with_identical_features_share_a_segment(spark, tmp_path):
    counters = {
        "video_view_count": "7",
        "video_like_count": "0",
        "video_comment_count": "0",
    }
    rows = [landed("20250101", video_id=video_id, **counters) for video_id in "abc"]
    segments_df = segment_videos(spark, write_crawl(tmp_path, video_details=rows))
    assert_rows(segments_df.select("segment_no"), [(0,)] * 3)


def test_top_topic_matches_each_channel_vocabulary(spark, tmp_path):
    # Synthetic comments: each channel has a distinct vocabulary, plus shared filler words.
    terms_by_channel = {
        "kitchen": "oven flour butter recipe garlic dough simmer spice".split(),
        "garage": "engine brake tyre clutch diesel piston gearbox wheel".split(),
        "космос": "орбита ракета планета звезда спутник комета луна марс".split(),
    }
    rng = random.Random(6)
    rows = [
        landed(
            "20250101",
            comment_id=f"{channel}{n}",
            channel_id=channel,
            video_id=f"{channel}{n // 10}",
            comment_text_display=f"The <b>{' '.join(rng.choices(terms, k=4))}</b> &amp; thanks",
        )
        for channel, terms in terms_by_channel.items()
        for n in range(200)
    ]
    rows.append(
        landed("20250101", comment_id="blank", channel_id="silent", video_id="silent")
    )
    result_df = comment_topics(
        spark, write_crawl(tmp_path, video_comments=rows), per_channel=1
    )
    top_topics = {
        channel: (share, terms)
        for channel, _, _, share, terms in collect_sorted_rows(result_df)
    }
    assert top_topics.keys() == terms_by_channel.keys()
    for channel, (share, terms) in top_topics.items():
        assert share > 0.5
        assert set(terms.split(", ")) == set(terms_by_channel[channel])


def test_topics_retain_minority_language_alongside_large_vocabulary(spark, tmp_path):
    # Synthetic comments: 28,561 distinct words on one channel, and three on another.
    vocabulary = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    texts = {("large", n): " ".join(vocabulary[n % 4 :: 4]) for n in range(12)}
    texts |= {("small", n): "орбита ракета планета" for n in range(2)}
    rows = [
        landed(
            "20250101", comment_id=f"{channel}{n}", channel_id=channel, video_id=str(n)
        )
        | {"comment_text_display": text}
        for (channel, n), text in texts.items()
    ]
    result_df = comment_topics(
        spark, write_crawl(tmp_path, video_comments=rows), 3, per_channel=3
    )
    shares_df = result_df.groupBy("channel_id").sum("topic_share")
    assert_rows(shares_df, [("large", 1.0), ("small", 1.0)])


def test_topic_shares_sum_to_one_for_edge_case_comments(spark, odd_crawl):
    totals = Counter()
    for channel, _, _, share, _ in collect_sorted_rows(
        comment_topics(spark, odd_crawl, 2, per_channel=2)
    ):
        totals[channel] += share
    assert totals
    assert list(totals.values()) == pytest.approx([1] * len(totals))
