"""Tests for API page validation. All response bodies, valid or malformed, are synthetic."""

from tests.support import assert_rows, page, write_crawl
from viewledger.entities import ALL_VIDEOS, VIDEO_COMMENTS
from viewledger.sources.crawl import CrawlFolder
from viewledger.sources.pages import (
    get_failed_pages,
    flatten,
    parse_entity_pages,
    parse_pages,
)

FAILURE_REASONS = {
    '{"items": []}': None,
    '\n{"error": null,\n "items": [{}]}\n': None,
    '{"items": [{"id": {"odd": "type"}}]}': None,
    None: "empty",
    " \t\r\n": "empty",
    "<html>": "malformed",
    "null": "malformed",
    '[{"items": []}]': "malformed",
    '{"items": [{"id": "complete"}, {"id": "cu': "malformed",
    '{"items": []} trailing': "malformed",
    '{"items": []}{"items": []}': "malformed",
    '{"items": []}, {"items": []}': "malformed",
    '{"items": []}]}': "malformed",
    '{"items": [{"id": "y"}]}], "z": [1': "malformed",
    '{"items": [{"id": "x"}]}], "closed": true} junk': "malformed",
    '{"items": []}, {"seal": ""}]}': "malformed",
    '{}], "responses": [{}, {"items": []}': "malformed",
    '{"items": [], "seal": "own"}': None,
    '{"items": [],}': "malformed",
    '{"items": [], "n": NaN}': "malformed",
    "{'items': []}": "malformed",
    '{"items": [], "error": {}}': "api_error",
    '{"error": "text"}': "api_error",
    "{}": "no_items",
    '{"items": {}}': "no_items",
}


def read_pages(spark, folder, pages):
    return CrawlFolder(spark, write_crawl(folder, api_pages=pages)).pages()


def test_every_page_is_valid_or_has_one_failure_reason(spark, tmp_path):
    pages_df = read_pages(
        spark,
        tmp_path,
        [page(n, "videos", body) for n, body in enumerate(FAILURE_REASONS)],
    )
    parsed_df = parse_pages(pages_df)
    assert_rows(
        parsed_df.select("page_id", "reason"), enumerate(FAILURE_REASONS.values())
    )
    expected_failures = [
        (body, reason) for body, reason in FAILURE_REASONS.items() if reason
    ]
    assert_rows(get_failed_pages(parsed_df).select("body", "reason"), expected_failures)


def test_missing_fields_become_null_or_default(spark, tmp_path):
    pages_df = read_pages(
        spark, tmp_path, [page(1, "uploads", [{}]), page(2, "videos", [{}])]
    )
    flattened_df = flatten(parse_entity_pages(pages_df, ALL_VIDEOS), ALL_VIDEOS)
    assert_rows(flattened_df, [(1, 0, 0, None, "N/A", None, None, None, "20250106")])


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    items = [
        {"id": "a", "snippet": {"totalReplyCount": "many", "videoId": "v"}},
        {"id": "b", "snippet": "gone"},
        {"id": "c", "snippet": {"totalReplyCount": 2}},
    ]
    pages_df = read_pages(spark, tmp_path, [page(1, "comment_threads", items)])
    flattened_df = flatten(parse_entity_pages(pages_df, VIDEO_COMMENTS), VIDEO_COMMENTS)
    expected = [("a", "v", None), ("b", None, None), ("c", None, 2)]
    assert_rows(
        flattened_df.select("comment_id", "video_id", "comment_reply_count"), expected
    )
