-- The listings that each weekly refresh after the first adds, removes or changes, and the columns that it changes.
WITH delivered AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('week', loaded_at))::INTEGER AS version
    FROM listing_records
    WHERE loaded_at IS NOT NULL
),
listings AS (
    SELECT * REPLACE (trim(lower(address), ' ') AS address)
    FROM delivered
    WHERE price > 1000 AND NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY version, link ORDER BY captured_at DESC, record_id DESC) = 1
),
compared AS (
    SELECT coalesce(b.version, a.version + 1) AS version, coalesce(b.link, a.link) AS link,
        CASE WHEN a.version IS NULL THEN 'added' WHEN b.version IS NULL THEN 'removed' ELSE 'changed' END AS change,
        concat_ws(
            ',',
            if(a.site IS DISTINCT FROM b.site, 'site', NULL),
            if(a.title IS DISTINCT FROM b.title, 'title', NULL),
            if(a.address IS DISTINCT FROM b.address, 'address', NULL),
            if(a.price IS DISTINCT FROM b.price, 'price', NULL),
            if(a.area_m2 IS DISTINCT FROM b.area_m2, 'area_m2', NULL),
            if(a.bedrooms IS DISTINCT FROM b.bedrooms, 'bedrooms', NULL),
            if(a.bathrooms IS DISTINCT FROM b.bathrooms, 'bathrooms', NULL),
            if(a.parking IS DISTINCT FROM b.parking, 'parking', NULL),
            if(a.pool IS DISTINCT FROM b.pool, 'pool', NULL),
            if(a.barbecue IS DISTINCT FROM b.barbecue, 'barbecue', NULL),
            if(a.terrace IS DISTINCT FROM b.terrace, 'terrace', NULL),
            if(a.gym IS DISTINCT FROM b.gym, 'gym', NULL),
            if(a.laundry IS DISTINCT FROM b.laundry, 'laundry', NULL)
        ) AS differing
    FROM listings AS a
    FULL JOIN listings AS b ON b.version = a.version + 1 AND a.link IS NOT DISTINCT FROM b.link
)
SELECT version, link, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE (change <> 'changed' OR differing <> '') AND version BETWEEN 2 AND (SELECT max(version) FROM delivered)
