"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digit groups, URL schemes and keywords.
The detector for each PII type then expands its anchor to a candidate match and validates it. Text
without anchors is scanned once and never parsed.
"""

import re
import string
from collections.abc import Callable, Iterable
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewledger.llm.batches import map_texts
from viewledger.llm.frames import unique_column_name
from viewledger.llm.spans import replace_spans, merge_spans

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_DIGIT_GROUPS_PATTERN = r"[0-9](?:[ -]?[0-9])++"


class PiiDetector(NamedTuple):
    """Detection rules for one PII type."""

    anchors: Iterable[str]
    shape: re.Pattern
    """Regex matched at the candidate's start. An optional `value` group narrows the reported span."""
    is_valid: Callable[[str], bool] = bool
    leading: str = ""
    """Characters to include when expanding a candidate to the left of its anchor."""


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _concat_combinations(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


def _keyword_detector(
    keywords: list[str], value: str, is_valid: Callable[[str], bool] = bool
) -> PiiDetector:
    """Build a detector for the `value` pattern preceded by a keyword and separator characters.

    Keywords match in lower, upper or title case.
    """
    anchors = {
        case_fn(keyword)
        for keyword in keywords
        for case_fn in (str.lower, str.upper, str.title)
    }
    label = rf"(?<![A-Za-z])(?i:(?:{'|'.join(keywords)})(?: number| no\.?)?)"
    pattern = re.compile(rf"{label}[ :=#\"']{{1,5}}(?P<value>{value})")
    return PiiDetector(sorted(anchors), pattern, is_valid)


# Detectors by PII type. Their order determines the order of the output spans.
PII_DETECTORS = {
    "email": PiiDetector(
        ["@"],
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        leading=string.ascii_letters + string.digits + "._%+-",
    ),
    "ip": PiiDetector(
        _concat_combinations(string.digits, ".", string.digits),
        re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
        _is_ip_address,
        leading=string.digits,
    ),
    "card": PiiDetector(
        _concat_combinations(string.digits, ["", " ", "-"], string.digits),
        re.compile(_DIGIT_GROUPS_PATTERN),
        _is_card_number,
    ),
    "phone": PiiDetector(
        _concat_combinations("+", string.digits),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(9, 15),
    ),
    "local_phone": _keyword_detector(
        ["tel", "phone", "fax"],
        r"[(0-9][ ()/0-9-]+[0-9]",
        _digit_count_validator(7, 15),
    ),
    "iban": _keyword_detector(
        ["iban"], r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b", _is_iban
    ),
    "account": _keyword_detector(
        ["account", "acct", "ssn"], _DIGIT_GROUPS_PATTERN, _digit_count_validator(8, 17)
    ),
    "login": PiiDetector(["://"], re.compile(r"://(?P<value>[^\s/:@]++:[^\s/@]++)@")),
    "secret": _keyword_detector(
        ["token", "secret", "password", "api_key", "apikey"],
        r"[A-Za-z0-9+/_-]{16,}",
        lambda value: bool(_extract_digits(value)),
    ),
    "access_key": PiiDetector(["AKIA", "ASIA"], re.compile(r"\bA[KS]IA[A-Z0-9]{16}\b")),
}


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add `pii_spans` with each match's `kind`, `start` and exclusive `end`, in code points.

    Candidates of the same type are matched left to right and never overlap, though different types
    may. A candidate that fails validation is discarded without retrying its substrings. Spans are
    listed in `PII_DETECTORS` order, then by start offset.

    Null or empty text has no spans. Rows are processed independently, including duplicates, in time
    linear in the text length and with no shuffle. Empty input gives empty output. An existing
    `pii_spans` column is overwritten; all other columns are preserved, including null values.
    """
    automaton = ahocorasick.Automaton()
    for pii_type, detector in PII_DETECTORS.items():
        for anchor in detector.anchors:
            automaton.add_word(anchor, (pii_type, len(anchor) - 1))
    automaton.make_automaton()
    spans = map_texts(
        "text",
        lambda texts: [_find_pii_spans(text, automaton) for text in texts],
        _SPANS_SCHEMA,
    )
    return docs.withColumn("pii_spans", spans)


def redact(annotated_docs: DataFrame, placeholder: str = "[redacted]") -> DataFrame:
    """Merge the spans from `detect_pii` and replace each one in `text` with `placeholder`."""
    merged_spans_col = unique_column_name(annotated_docs, "runs")
    with_merged_spans = annotated_docs.withColumn(
        merged_spans_col, merge_spans(col("pii_spans"))
    )
    text = replace_spans(col("text"), col(merged_spans_col), placeholder)
    return with_merged_spans.withColumn("text", text).drop(merged_spans_col)


def _find_pii_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    spans_by_type = {pii_type: [] for pii_type in PII_DETECTORS}
    last_match_end = dict.fromkeys(PII_DETECTORS, 0)
    for anchor_end, (pii_type, end_offset) in automaton.iter(text):
        detector = PII_DETECTORS[pii_type]
        start = anchor_end - end_offset
        min_start = last_match_end[pii_type]
        if start < min_start:
            continue
        while start > min_start and text[start - 1] in detector.leading:
            start -= 1
        if candidate := detector.shape.match(text, start):
            last_match_end[pii_type] = candidate.end()
            value_group = candidate.lastgroup or 0
            if detector.is_valid(candidate[value_group]):
                spans_by_type[pii_type].append((pii_type, *candidate.span(value_group)))
    return [span for spans in spans_by_type.values() for span in spans]
