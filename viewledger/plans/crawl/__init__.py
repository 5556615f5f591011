"""Crawl jobs: response contents, failure reports and request planning."""
