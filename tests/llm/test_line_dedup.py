import random
from collections import Counter

import pytest

from tests.llm.support import (
    sorted_distinct_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from viewledger.llm.line_dedup import dedup_lines


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_line_dedup(rows, max_edits):
    seen_lines, results = set(), {}
    for doc_id, text in sorted_distinct_documents(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or all(
                edit_distance(line, seen) > max_edits for seen in seen_lines
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        results[doc_id, text] = None if text is None else "\n".join(retained_lines)
    return Counter((row[0], results[row]) for row in rows)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abé😀 ", k=rng.randint(0, 9))) for _ in range(300)]
    rows = [(n, "\n".join(lines[n * 5 : n * 5 + 5])) for n in range(60)]
    rows += [
        rows[3],
        (None, rows[0][1] + "\nall of its own"),
        (70, None),
        (71, ""),
        (72, "\n\n"),
    ]
    result = dedup_lines(table(spark, rows), max_edits).collect()
    assert Counter((row.doc_id, row.text) for row in result) == brute_force_line_dedup(
        rows, max_edits
    )


def test_detects_single_edit_at_any_position_in_long_line(spark):
    line = random_text(1, 30_000)
    middle = len(line) // 2
    near_duplicates = [line[1:], line + "x", line[:middle] + "#" + line[middle + 1 :]]
    distinct_line = line[:middle] + "###" + line[middle:]
    docs = table(
        spark, [(1, line), (2, "\n".join([*near_duplicates, distinct_line, "}", "}"]))]
    )
    docs = with_conflicting_columns(docs, "found", "lines", "doc", "line", "N_LINES")
    first, second = dedup_lines(docs, min_chars=2).sort("doc_id").collect()
    assert (first.text, first.removed_lines) == (line, [])
    assert (second.text, second.n_lines, second.removed_lines) == (
        distinct_line + "\n}\n}",
        6,
        [0, 1, 2],
    )
    assert (second.found, second.lines, second.doc, second.line) == ("mine",) * 4


def test_empty_table(spark):
    assert dedup_lines(table(spark, [])).collect() == []
