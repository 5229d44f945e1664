-- Each link's newest validly priced record.
SELECT record_id, link, site, captured_at, title, trim(lower(address), ' ') AS address,
    price, area_m2, bedrooms, bathrooms, parking, pool, barbecue, terrace, gym, laundry
FROM listing_records
WHERE price > 1000 AND NOT isnan(price)
QUALIFY row_number() OVER (PARTITION BY link ORDER BY captured_at DESC, record_id DESC) = 1
