-- Null and NaN counts for every column of the two product tables.
WITH raw AS (
    SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM raw_products
),
typed AS (
    SELECT count(*) AS total_rows, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (
            if(isnan(price_kg), NULL, price_kg) AS price_kg,
            if(isnan(rating), NULL, rating) AS rating,
            if(isnan(price), NULL, price) AS price)
        FROM product_metrics
    )
)
SELECT 'raw_products' AS table_name, column_name, total_rows, total_rows - present AS missing
FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE present)
UNION ALL
SELECT 'product_metrics', column_name, total_rows, total_rows - present
FROM (UNPIVOT typed ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE present)
