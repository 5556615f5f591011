"""DuckDB reference queries for the reports on failed and missing pages."""

from viewledger.plans.shared_sql import ITEMS, PAGES

QUARANTINE_FAILED_PAGES = f"""
SELECT page_id, endpoint, request_key, reason,
       try_cast(doc ->> '$.error.code' AS INT) AS error_code,
       doc ->> '$.error.errors[0].reason' AS error_reason, coalesce(n, 0) AS items_kept
FROM {PAGES}
LEFT JOIN (SELECT endpoint, request_key, export_date, count(*) AS n FROM {ITEMS} GROUP BY ALL)
    USING (endpoint, request_key, export_date)
WHERE reason IS NOT NULL
"""

RETRY_REQUESTS = f"""
WITH fetched AS {PAGES},
     pages AS (
         SELECT * REPLACE (coalesce(
             max(export_date) FILTER (page_token IS NULL)
                 OVER (PARTITION BY endpoint, request_key ORDER BY fetched_at),
             export_date) AS export_date)
         FROM fetched),
     owed AS (
         SELECT endpoint, request_key, export_date, page_token FROM pages
         UNION
         SELECT endpoint, request_key, export_date, doc ->> '$.nextPageToken' AS announced
         FROM pages WHERE reason IS NULL AND announced IS NOT NULL
         EXCEPT
         SELECT endpoint, request_key, export_date, page_token FROM pages WHERE reason IS NULL)
SELECT o.*, count(page_id) AS attempts, coalesce(arg_max(reason, page_id), 'not_fetched') AS cause
FROM owed o
LEFT JOIN pages p
       ON (o.endpoint, o.request_key, o.export_date) = (p.endpoint, p.request_key, p.export_date)
      AND o.page_token IS NOT DISTINCT FROM p.page_token
GROUP BY 1, 2, 3, 4
"""

PAGE_CHAIN_ORDER = f"""
WITH RECURSIVE
    good AS (
        SELECT page_id, endpoint, request_key, page_token, doc ->> '$.nextPageToken' AS next_token,
               count(*) OVER (PARTITION BY endpoint, request_key) AS longest
        FROM {PAGES} WHERE reason IS NULL),
    follows AS (
        SELECT a.page_id AS earlier, b.page_id AS later, a.longest
        FROM good a JOIN good b
          ON (a.endpoint, a.request_key) = (b.endpoint, b.request_key)
         AND a.next_token = b.page_token),
    numbered (page_id, page_no) AS (
        SELECT page_id, 1 FROM good WHERE page_token IS NULL
        UNION
        SELECT later, page_no + 1 FROM numbered JOIN follows ON page_id = earlier
        WHERE page_no < longest),
    ending (page_id) AS (
        SELECT page_id FROM good WHERE next_token IS NULL
        UNION
        SELECT earlier FROM ending JOIN follows ON page_id = later)
SELECT page_id, endpoint, request_key, page_no, page_id IN (FROM ending) AS reaches_end
FROM good LEFT JOIN (SELECT page_id, min(page_no) page_no FROM numbered GROUP BY 1) USING (page_id)
"""
