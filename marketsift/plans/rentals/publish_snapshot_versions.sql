-- Each weekly delivery consolidated on its own. A delivery without a valid price still takes its number.
WITH delivered AS (SELECT *, date_trunc('week', loaded_at)::DATE AS week_start FROM listing_records),
versions AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start)::INTEGER AS version,
        week_start = max(week_start) OVER () AS is_current
    FROM (SELECT DISTINCT week_start FROM delivered WHERE week_start IS NOT NULL)
)
SELECT version, week_start, is_current, record_id, link, site, captured_at, title,
    trim(lower(address), ' ') AS address, price
FROM delivered JOIN versions USING (week_start)
WHERE price > 1000 AND NOT isnan(price)
QUALIFY row_number() OVER (PARTITION BY version, link ORDER BY captured_at DESC, record_id DESC) = 1
