-- Density clusters of the complete products over four scaled features, from all pairs of neighbours.
WITH RECURSIVE points AS (
    SELECT product_id,
        [
            coalesce(price / nullif(stddev_samp(price) OVER (), 0), 0),
            coalesce(price_kg / nullif(stddev_samp(price_kg) OVER (), 0), 0),
            coalesce(rating / nullif(stddev_samp(rating) OVER (), 0), 0),
            coalesce(reviews / nullif(stddev_samp(reviews) OVER (), 0), 0)
        ] AS point
    FROM product_metrics
    WHERE isfinite(price_kg) AND isfinite(rating) AND reviews IS NOT NULL AND isfinite(price)
),
neighbours AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS other
    FROM points AS a JOIN points AS b ON list_distance(a.point, b.point) <= 0.5
),
cores(core, least_linked) USING KEY (core) AS (
    SELECT product_id, product_id FROM neighbours GROUP BY product_id HAVING count(*) >= 5
    UNION ALL
    SELECT known.core, min(lowered.least_linked)
    FROM cores AS lowered
    JOIN neighbours ON product_id = lowered.core
    JOIN recurring.cores AS known ON known.core = other AND lowered.least_linked < known.least_linked
    GROUP BY known.core
),
clusters AS (SELECT core, dense_rank() OVER (ORDER BY least_linked) - 1 AS number FROM cores)
SELECT product_id, coalesce(min(number), -1)::INTEGER AS cluster_id,
    CASE WHEN bool_or(core = product_id) THEN 'core' WHEN cluster_id >= 0 THEN 'border' ELSE 'noise' END AS point_kind
FROM neighbours LEFT JOIN clusters ON core = other
GROUP BY product_id
