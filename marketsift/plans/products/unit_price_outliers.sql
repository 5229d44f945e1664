-- The offers whose listed unit price is below 1 or above 50.
WITH products AS (
    SELECT offer_id, shop, sku, brand, format_text,
        try_cast(replace(regexp_extract(format_text, '[0-9]+[.,][0-9]+'), ',', '.') AS DOUBLE) AS price_kg
    FROM raw_products
    WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
)
SELECT *, if(price_kg < 1, 'low', 'high') AS side FROM products WHERE price_kg < 1 OR price_kg > 50
