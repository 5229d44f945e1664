-- Products in thirty equal-width bins of three columns.
WITH numbers AS (
    SELECT column_name, value
    FROM (UNPIVOT product_metrics ON price_kg, rating, reviews INTO NAME column_name VALUE value)
    WHERE isfinite(value)
),
ranges AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi FROM numbers GROUP BY ALL
),
bins AS (
    SELECT *, unnest(range(if(lo = hi, 1, 30)))::INTEGER AS bin FROM ranges
),
placed AS (
    SELECT column_name, value, if(lo = hi, 0, least(floor(30 * (value - lo) / (hi - lo)), 29))::INTEGER AS bin
    FROM numbers JOIN ranges USING (column_name)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 30 AS lower_edge, lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
    count(value) AS products
FROM bins LEFT JOIN placed USING (column_name, bin)
GROUP BY ALL
