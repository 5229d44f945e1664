-- Mean rent per city, overall and by bedrooms, bathrooms and parking spaces.
WITH adverts AS (
    SELECT
        CASE WHEN contains(address, 'La Serena') THEN 'La Serena'
             WHEN contains(address, 'Coquimbo') THEN 'Coquimbo' ELSE 'Otras zonas' END AS city,
        coalesce(try_cast(regexp_replace(price_text, '[^0-9]', '', 'g') AS DOUBLE), 0) AS price,
        NULL::INTEGER AS "all",
        coalesce(try_cast(regexp_replace(bedrooms_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS bedrooms,
        coalesce(try_cast(regexp_replace(bathrooms_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS bathrooms,
        coalesce(try_cast(regexp_replace(parking_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS parking
    FROM rental_ads
)
SELECT city, feature, amount,
    count(*) AS listings, avg(price) AS avg_price, format('${:,}', round(avg(price))::BIGINT) AS price_label
FROM adverts UNPIVOT INCLUDE NULLS (amount FOR feature IN ("all", bedrooms, bathrooms, parking))
WHERE price BETWEEN 150000 AND 1500000
GROUP BY ALL
