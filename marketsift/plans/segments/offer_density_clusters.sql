-- For each complete offer, the lowest cluster among the core products near it, from all pairs.
WITH RECURSIVE observed AS (
    FROM (
        SELECT product_id, NULL::BIGINT AS offer_id, price_kg, rating, reviews, price FROM product_metrics
        UNION ALL
        SELECT NULL, offer_id, try_cast(replace(regexp_extract(format_text, '[0-9]+[.,][0-9]+'), ',', '.') AS DOUBLE),
            try_cast(regexp_extract(rating_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1) AS DOUBLE),
            try_cast(regexp_extract(reviews_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9]+)[\s\v\x{85}\p{Z}]*$', 1) AS INTEGER),
            try_cast(replace(regexp_replace(price_text, '[^0-9.,]', '', 'g'), ',', '.') AS DOUBLE)
        FROM raw_products
        WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
    )
    WHERE isfinite(price_kg) AND isfinite(rating) AND reviews IS NOT NULL AND isfinite(price)
),
scales AS (
    SELECT [stddev_samp(price), stddev_samp(price_kg), stddev_samp(rating), stddev_samp(reviews)] AS spreads
    FROM observed
    WHERE product_id IS NOT NULL
),
points AS MATERIALIZED (
    SELECT product_id, offer_id,
        [coalesce(pair[1] / nullif(pair[2], 0), 0) FOR pair IN list_zip([price, price_kg, rating, reviews], spreads)]
            AS point
    FROM observed, scales
),
neighbours AS MATERIALIZED (
    SELECT a.product_id, a.offer_id, b.product_id AS other
    FROM points AS a JOIN points AS b ON b.product_id IS NOT NULL AND list_distance(a.point, b.point) <= 0.5
),
cores(core, least_linked) USING KEY (core) AS (
    SELECT product_id, product_id FROM neighbours WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 5
    UNION ALL
    SELECT known.core, min(lowered.least_linked)
    FROM cores AS lowered
    JOIN neighbours ON product_id = lowered.core
    JOIN recurring.cores AS known ON known.core = other AND lowered.least_linked < known.least_linked
    GROUP BY known.core
),
clusters AS (SELECT core, dense_rank() OVER (ORDER BY least_linked) - 1 AS number FROM cores)
SELECT offer_id, coalesce(min(number), -1)::INTEGER AS cluster_id
FROM points LEFT JOIN neighbours USING (offer_id) LEFT JOIN clusters ON core = other
WHERE offer_id IS NOT NULL
GROUP BY offer_id
