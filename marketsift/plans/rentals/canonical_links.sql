-- Spellings and records per link without its query and fragment.
SELECT regexp_extract(link, '^[^#?]*') AS canonical_link, count(DISTINCT link) AS spellings,
    count(DISTINCT record_id) AS records, min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM listing_records
WHERE link IS NOT NULL
GROUP BY ALL
