-- The brand and specialty dictionaries, commonest label first and null last.
SELECT column_name, label,
    (row_number() OVER (PARTITION BY column_name ORDER BY label IS NULL, count(*) DESC, label) - 1)::INTEGER
        AS code,
    count(*) AS products
FROM product_metrics UNPIVOT INCLUDE NULLS (label FOR column_name IN (brand, specialty))
GROUP BY column_name, label
