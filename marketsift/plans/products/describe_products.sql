-- A summary of the finite values of each numeric product column.
WITH numbers AS (
    SELECT column_name, value
    FROM (UNPIVOT product_metrics ON price, rating, reviews, price_kg INTO NAME column_name VALUE value)
    WHERE isfinite(value)
)
SELECT column_name, count(value) AS filled, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS minimum, max(value) AS maximum
FROM unnest(['price', 'rating', 'reviews', 'price_kg']) AS names(column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
