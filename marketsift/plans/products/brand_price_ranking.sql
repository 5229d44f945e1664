-- Brands ranked by mean unit price. Values are whole millionths, so that rounding half up is exact.
WITH products AS (
    SELECT brand,
        (try_cast(replace(regexp_extract(format_text, '[0-9]+[.,][0-9]+'), ',', '.') AS DECIMAL(30, 6))
            * 1000000)::HUGEINT AS price_kg
    FROM raw_products
    WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
),
brands AS (
    SELECT brand,
        ((2 * sum(price_kg) + 10000 * count(price_kg)) // (20000 * count(price_kg))) / 100 AS avg_price_kg
    FROM products
    GROUP BY brand
)
SELECT (row_number() OVER (ORDER BY avg_price_kg DESC NULLS LAST, brand NULLS FIRST))::INTEGER AS place, *
FROM brands
