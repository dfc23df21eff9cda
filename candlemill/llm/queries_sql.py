"""DuckDB equivalents of the queries in :mod:`candlemill.llm.queries` that SQL can express."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
judged AS (
    SELECT *, CASE WHEN payload_bytes >= 100 AND row_number() OVER same > 1
        THEN min(page_id) OVER same END AS refers_to
    FROM payloads WINDOW same AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM judged
"""
