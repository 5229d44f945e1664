-- Mean rent by city and bedrooms, counting each advert once.
WITH adverts AS (
    SELECT price, coalesce(bedrooms, 0) AS bedrooms,
        CASE WHEN contains(lower(address), 'la serena') THEN 'La Serena'
             WHEN contains(lower(address), 'coquimbo') THEN 'Coquimbo' ELSE 'Otras zonas' END AS city
    FROM listing_records
    WHERE price > 1000 AND NOT isnan(price)
    QUALIFY row_number() OVER (
        PARTITION BY regexp_extract(link, '^[^#?]*') ORDER BY captured_at DESC, record_id DESC) = 1
)
SELECT city, bedrooms,
    count(*) AS listings, avg(price) AS avg_price, format('${:,}', round(avg(price))::BIGINT) AS price_label
FROM adverts
WHERE price BETWEEN 150000 AND 1500000
GROUP BY ALL
