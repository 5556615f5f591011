"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text, false FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM split WHERE NOT is_document AND len(words) > 0
), windows AS (
    SELECT item_id, unnest([
        array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE is_document
), stretches AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), phrases AS (
    SELECT doc_id, place, width, array_to_string(ahead[:width], ' ') AS phrase
    FROM stretches JOIN (SELECT DISTINCT width FROM items) ON width <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
"""
