-- What each expected rental site delivered.
WITH delivered AS (
    SELECT site, count(record_id) AS records, count(*) FILTER (price > 1000 AND NOT isnan(price)) AS priced,
        max(captured_at) AS last_capture
    FROM sites LEFT JOIN listing_records USING (site)
    WHERE kind = 'rental'
    GROUP BY site
)
SELECT *, CASE WHEN records > 0 THEN 'ok'
               WHEN EXISTS (FROM delivered WHERE records > 0) THEN 'warning' ELSE 'failed' END AS verdict
FROM delivered
