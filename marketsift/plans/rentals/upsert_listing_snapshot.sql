-- Each link's newest validly priced record, with when and how often the link was seen.
SELECT link, record_id, site, title, trim(lower(address), ' ') AS address, price,
    min(captured_at) OVER advert AS first_seen,
    max(captured_at) OVER advert AS last_seen,
    count(DISTINCT record_id) OVER advert AS sightings
FROM listing_records
WHERE link IS NOT NULL AND price > 1000 AND NOT isnan(price)
WINDOW advert AS (PARTITION BY link)
QUALIFY row_number() OVER (PARTITION BY link ORDER BY captured_at DESC, record_id DESC) = 1
