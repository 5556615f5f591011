"""Tests for reports, using small synthetic datasets with hand-computed expected results."""

import json
from datetime import date

import pytest

from tests.support import assert_rows, landed, page, parse_utc, write_crawl
from viewledger.jobs import discover_jobs


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: discover_jobs()[name](
        spark, write_crawl(tmp_path, **tables)
    )


def on(day, **values):
    """Build a lake row for the given day of January 2025."""
    return landed(f"202501{day:02}", **values)


def jan(day):
    return date(2025, 1, day)


def views(counts, video_id="v", **values):
    return [
        on(day, video_id=video_id, video_view_count=n, **values)
        for day, n in counts.items()
    ]


def post(kind, timestamp, **values):
    return on(
        20,
        **{f"{kind}_published_at": timestamp, f"{kind}_updated_at": timestamp},
        **values,
    )


def test_retry_requests(report):
    def make_page(page_id, key, token, next_token, day_time):
        body = json.dumps({"items": [], "nextPageToken": next_token})
        return page(
            page_id,
            "uploads",
            body,
            f"2025-01-0{day_time}",
            request_key=key,
            page_token=token,
        )

    pages = [
        make_page(1, "over midnight", None, "t", "6T23:59"),
        make_page(2, "over midnight", "t", None, "7T00:01"),
        make_page(3, "cut off", None, "t", "6T23:59"),
        make_page(4, "cut off", "t", "u", "7T00:01"),
        make_page(5, "cut off", None, None, "7T12:00"),
        page(6, "uploads", None, request_key="failed twice"),
        page(7, "uploads", "<html>", request_key="failed twice"),
        page(8, "uploads", None, request_key="retried"),
        page(9, "uploads", [], request_key="retried"),
    ]
    expected = [
        ("uploads", "cut off", "20250106", "u", 0, "not_fetched"),
        ("uploads", "failed twice", "20250106", None, 2, "malformed"),
    ]
    assert_rows(report("retry_requests", api_pages=pages), expected)


def test_counter_drops(report):
    snapshots = views({1: "10", 2: "N/A", 3: "7", 4: "10", 5: "8", 6: "9", 7: "1"})
    expected = [(jan(3), 7, 10, True), (jan(5), 8, 10, False), (jan(7), 1, 9, None)]
    drops_df = report("counter_drops", video_details=snapshots)
    assert_rows(drops_df.drop("video_id", "counter_name"), expected)


def test_title_change_effect(report):
    snapshots = views({1: "0", 3: "20"}, video_title="old")
    snapshots += views({4: "100", 8: "300"}, video_title="new")
    expected = [("v", jan(4), "old", "new", 10.0, 50.0)]
    assert_rows(report("title_change_effect", video_details=snapshots), expected)


def test_playlist_memberships(report):
    listings = [(1, "p", "a"), (1, "p", "b"), (2, "p", "a"), (1, "q", "a")]
    listings += [(1, "r", "a"), (3, "r", None)]
    entries = [
        on(day, playlist_id=playlist, video_id=video)
        for day, playlist, video in listings
    ]
    expected = [
        ("p", "a", jan(1), jan(2), True),
        ("p", "b", jan(1), jan(1), False),
        ("q", "a", jan(1), jan(1), True),
        ("r", "a", jan(1), jan(1), False),
    ]
    assert_rows(report("playlist_memberships", video_playlists=entries), expected)


def test_commenter_retention(report):
    # 6, 13 and 20 January are Mondays.
    activity = [("ann", 6), ("ann", 7), ("ann", 20), ("bo", 12), ("cy", 13), (None, 6)]
    comments = [
        post(
            "comment", f"2025-01-{day:02}T12:00:00Z", comment_id=str(n), channel_id="c"
        )
        | {"comment_author_channel_id": author}
        for n, (author, day) in enumerate(activity)
    ]
    expected = [(jan(6), 0, 2, 2, 1.0), (jan(6), 2, 1, 2, 0.5), (jan(13), 0, 1, 1, 1.0)]
    assert_rows(
        report("commenter_retention", video_comments=comments).drop("channel_id"),
        expected,
    )


def test_comment_response_times(report):
    noon = "2025-01-01T12:00:00Z"
    comments = [post("comment", noon, comment_id=id, channel_id="c") for id in "wxyz"]
    valid_replies = [("w", "c", "12:01"), ("w", "c", "12:09"), ("x", "c", "12:03")]
    ignored_replies = [("y", "fan", "12:01"), ("z", "c", "11:00")]
    replies = [
        post(
            "reply",
            f"2025-01-01T{time}:00Z",
            reply_comment_id=str(n),
            reply_channel_id=author,
        )
        | {"comment_id_parrent": parent}
        for n, (parent, author, time) in enumerate(valid_replies + ignored_replies)
    ]
    times_df = report(
        "comment_response_times", video_comments=comments, video_replies=replies
    )
    assert_rows(times_df, [("c", 4, 2, 0.5, 120.0)])


def test_vanished_videos(report):
    listings = [
        (1, "p", "goes"),
        *((day, "p", "stays") for day in (1, 3, 4)),
        (1, "q", "x"),
    ]
    uploads = [
        on(day, playlist_id=playlist, video_id=video)
        for day, playlist, video in listings
    ]
    expected = [("goes", "p", None, jan(1), jan(3), 2)]
    assert_rows(report("vanished_videos", all_videos=uploads), expected)


def test_snapshot_gaps(report):
    snapshots = views({1: "1", 5: "1", 6: "1"}) + views(
        {2: "1", 3: "1"}, video_id="other"
    )
    assert_rows(
        report("snapshot_gaps", video_details=snapshots), [("v", jan(2), jan(4), 3, 2)]
    )


def test_fill_snapshot_gaps(report):
    snapshots = views({1: "", 2: "9" * 18, 3: "N/A", 6: "1", 7: None})
    filled_df = report("fill_snapshot_gaps", video_details=snapshots)
    expected = [
        (1, True, None, 0),
        (2, True, 999_999_999_999_999_999, 0),
        (3, True, 749_999_999_999_999_999, 1),
        (4, False, 500_000_000_000_000_000, 1),
        (5, False, 250_000_000_000_000_000, 1),
        (6, True, 1, 0),
        (7, True, None, 0),
    ]
    columns = ["day(d_date)", "has_snapshot", "video_view_count", "filled_counters"]
    assert_rows(filled_df.selectExpr(columns), expected)


def test_lake_inventory(report):
    modified_days = {
        "p20250101.parquet": 1,
        "p20250104.parquet": 5,
        "p20250230.parquet": 5,
        "_DONE": 5,
    }
    files = [
        {
            "bucket_name": "b",
            "file_key": f"playlist/year=2025/month=01/{name}",
            "size_bytes": 10,
        }
        | {"last_modified": parse_utc(f"2025-01-0{day}T23:59")}
        for name, day in modified_days.items()
    ]
    expected = [("b", "playlist", 4, 40, 2, jan(1), jan(4), 2, 1)]
    assert_rows(report("lake_inventory", lake_files=files), expected)


def test_reconcile_channel_totals(report):
    channel = on(1, channel_id="c", playlist_id="p", video_count="3", view_count="100")
    totals_df = report(
        "reconcile_channel_totals",
        channel_overview=[channel],
        all_videos=[
            on(1, playlist_id="p", video_id=video)
            for video in ("v", "v", "hidden", None)
        ],
        video_details=views({1: "60", 2: "99"}) + views({1: "5"}, video_id="unlisted"),
    )
    assert_rows(totals_df, [("c", jan(1), 3, 2, 1, 1, 100, 60, 40)])


def test_reconcile_reply_counts(report):
    reported = {"short": 3, "stale": 0, "unknown": None}
    counts_df = report(
        "reconcile_reply_counts",
        video_comments=[
            on(1, comment_id=id, video_id="v", comment_reply_count=n)
            for id, n in reported.items()
        ],
        video_replies=[
            on(1, reply_comment_id=id, comment_id_parrent=parent)
            for id, parent in [
                ("a", "short"),
                ("a", "short"),
                ("b", "stale"),
                ("c", "lost"),
            ]
        ],
    )
    assert_rows(counts_df, [("v", 3, 3, 2, 2, 1, 1)])


def test_comment_star_schema_keeps_and_reports_orphan_reply(spark, tmp_path, warehouse):
    noon = "2025-01-01T12:00:00Z"
    comment = post("comment", noon, comment_id="m", channel_id="c", video_id="v")
    replies = [
        post("reply", noon, reply_comment_id=reply, comment_id_parrent=parent)
        | {"reply_channel_id": "ann", "reply_author": name}
        for reply, parent, name in [("r1", "m", "Old name"), ("r2", "lost", "New name")]
    ]
    crawl_dir = write_crawl(
        tmp_path / "crawl", video_comments=[comment], video_replies=replies
    )
    authors_df = discover_jobs()["build_comment_star"](spark, crawl_dir, warehouse.root)
    expected_author = ("ann", "New name", None, False, 0, 2, 1, 1, 1, 0)
    assert_rows(authors_df.drop("first_published", "last_published"), [expected_author])
    facts_df = (
        warehouse.model("fact_reply")
        .read()
        .select("reply_id", "channel_id", "video_id")
    )
    assert_rows(facts_df, [("r1", "c", "v"), ("r2", None, None)])
    assert warehouse.model("fact_comment").read().count() == 1
    failed_df = warehouse.model("comment_test_results").read().filter("NOT passed")
    assert_rows(failed_df, [("fact_reply", "comment_id", "relationships", 1, False, 2)])


def test_calendar_growth_compares_consecutive_selected_dates(spark, tmp_path):
    published = {"old": "2020-05-01T00:00:00Z", "new": "2024-11-30T23:59:59Z"}
    crawl_dir = write_crawl(
        tmp_path,
        channel_overview=[on(day, channel_id="c") for day in (1, 2, 3)],
        all_videos=[
            on(3, video_id=id, video_published_at=ts) for id, ts in published.items()
        ],
        video_details=[
            on(day, video_id=id, video_like_count=str(day**2))
            for id in published
            for day in (1, 2, 3)
        ],
    )
    filters = {"dates": "day(d_date) <> 2", "videos": "published_quarter = 4"}
    growth_df = discover_jobs()["publish_calendar_growth"](spark, crawl_dir, **filters)
    monthly_df = growth_df.filter("level_name = 'month'")
    series_df = monthly_df.select("published_month", "d_date", "like_per_day")
    assert_rows(series_df, [(11, jan(1), 0), (11, jan(3), 8)])
