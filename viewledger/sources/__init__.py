"""Readers and writers for response pages, the lake, stored tables, watermarks and SQL databases."""
