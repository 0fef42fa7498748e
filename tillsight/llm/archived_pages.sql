WITH ranked AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER same_payload AS first_id,
        row_number() OVER (same_payload ORDER BY page_id NULLS LAST) AS place
    FROM pages
    WINDOW same_payload AS (PARTITION BY coalesce(html, ''))
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN payload_bytes >= 100 AND place > 1 THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN payload_bytes >= 100 AND place > 1 THEN first_id END AS refers_to
FROM ranked
