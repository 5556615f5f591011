"""Tokenization of comment text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace

_MARKUP_PATTERN = r"</?[a-zA-Z][^<>]*>|&#?\w+;|https?://[^\s<]+"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"


def words(html: Column | str) -> Column:
    """Extract lowercase words in any script, after stripping HTML tags, entities and URLs."""
    return regexp_extract_all(
        lower(regexp_replace(html, _MARKUP_PATTERN, " ")), lit(_WORD_PATTERN), 0
    )
