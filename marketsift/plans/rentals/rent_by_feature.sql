-- Mean rent by bedrooms, by bathrooms and by parking spaces.
WITH adverts AS (
    SELECT
        coalesce(try_cast(regexp_replace(price_text, '[^0-9]', '', 'g') AS DOUBLE), 0) AS price,
        coalesce(try_cast(regexp_replace(bedrooms_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS bedrooms,
        coalesce(try_cast(regexp_replace(bathrooms_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS bathrooms,
        coalesce(try_cast(regexp_replace(parking_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS parking
    FROM rental_ads
)
SELECT feature, amount,
    count(*) AS listings, avg(price) AS avg_price, format('${:,}', round(avg(price))::BIGINT) AS price_label
FROM adverts UNPIVOT (amount FOR feature IN (bedrooms, bathrooms, parking))
WHERE price BETWEEN 150000 AND 1500000
GROUP BY ALL
