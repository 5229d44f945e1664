-- Each week's snapshot compared with that of the week before.
WITH weekly AS (
    SELECT link, date_trunc('week', captured_at)::DATE AS week_start, price
    FROM listing_records
    WHERE link IS NOT NULL AND price > 1000 AND NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY link, week_start ORDER BY captured_at DESC, record_id DESC) = 1
),
earlier AS (
    SELECT link, week_start + 7 AS week_start, price FROM weekly
)
SELECT week_start,
    count(*) FILTER (earlier.price IS NULL) AS added,
    count(*) FILTER (weekly.price IS NULL) AS removed,
    count(*) FILTER (weekly.price > earlier.price) AS raised,
    count(*) FILTER (weekly.price < earlier.price) AS lowered,
    count(*) FILTER (weekly.price = earlier.price) AS unchanged
FROM weekly FULL JOIN earlier USING (link, week_start)
WHERE week_start IN (SELECT week_start FROM weekly)
GROUP BY ALL
