-- Gaussian kernel densities of three columns at 200 points each, with every value meeting every point.
WITH numbers AS (
    SELECT column_name, value
    FROM (UNPIVOT product_metrics ON price_kg, rating, reviews INTO NAME column_name VALUE value)
    WHERE isfinite(value)
),
kernels AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM numbers
    GROUP BY column_name
    HAVING lo < hi
),
points AS (
    SELECT *, unnest(range(200))::INTEGER AS point_no FROM kernels
),
estimates AS (
    SELECT column_name, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM points) JOIN numbers USING (column_name)
    GROUP BY ALL
)
SELECT column_name, point_no, x, if(estimate < 1e-12, 0, estimate) AS density FROM estimates
