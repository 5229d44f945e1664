-- How many identified offers repeat another.
SELECT count(*) AS total_rows,
    count(DISTINCT (shop, sku, brand, price_text, format_text, rating_text, reviews_text)) AS distinct_rows,
    total_rows - distinct_rows AS duplicate_rows
FROM raw_products
WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
