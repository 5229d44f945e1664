-- Mean and spread of unit prices, and mean rating, per brand. Values are whole millionths, so that rounding
-- half up is exact.
WITH products AS (
    SELECT brand,
        (try_cast(replace(regexp_extract(format_text, '[0-9]+[.,][0-9]+'), ',', '.') AS DECIMAL(30, 6))
            * 1000000)::HUGEINT AS price_kg,
        (try_cast(regexp_extract(rating_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1)
                  AS DECIMAL(30, 6)) * 1000000)::HUGEINT AS rating
    FROM raw_products
    WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
)
SELECT (row_number() OVER (ORDER BY brand IS NULL, count(*) DESC, brand) - 1)::INTEGER AS brand_code,
    brand,
    count(*) AS products,
    ((2 * sum(price_kg) + 10000 * count(price_kg)) // (20000 * count(price_kg))) / 100 AS avg_price_kg,
    floor(sqrt((count(price_kg) * sum(price_kg * price_kg) - sum(price_kg) * sum(price_kg))
               / nullif(count(price_kg) * (count(price_kg) - 1), 0)) / 10000 + 0.5) / 100 AS stddev_price_kg,
    sign(sum(rating)) * ((2 * abs(sum(rating)) + 100000 * count(rating)) // (200000 * count(rating))) / 10
        AS avg_rating
FROM products
GROUP BY brand
