-- Complete products and offers per decile of the products, and each feature's population stability index.
WITH offers AS (
    SELECT try_cast(replace(regexp_extract(format_text, '[0-9]+[.,][0-9]+'), ',', '.') AS DOUBLE) AS price_kg,
        try_cast(regexp_extract(rating_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1) AS DOUBLE),
        try_cast(regexp_extract(reviews_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9]+)[\s\v\x{85}\p{Z}]*$', 1) AS INTEGER),
        try_cast(replace(regexp_replace(price_text, '[^0-9.,]', '', 'g'), ',', '.') AS DOUBLE)
    FROM raw_products
    WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
),
observed AS (
    SELECT is_new, unnest(['price_kg', 'rating', 'reviews', 'price']) AS feature,
        unnest([price_kg, rating, reviews, price]) AS value
    FROM (
        SELECT false AS is_new, price_kg, rating, reviews, price FROM product_metrics
        UNION ALL
        SELECT true, * FROM offers
    )
    WHERE isfinite(price_kg) AND isfinite(rating) AND reviews IS NOT NULL AND isfinite(price)
),
ranked AS (
    SELECT *, count(*) FILTER (NOT is_new) OVER (PARTITION BY feature) AS products,
        count(*) FILTER (NOT is_new) OVER (PARTITION BY feature ORDER BY value)
            - count(*) FILTER (NOT is_new) OVER (PARTITION BY feature, value) AS below
    FROM observed
    QUALIFY products > 0 AND bool_or(is_new) OVER (PARTITION BY feature)
),
bins AS (
    SELECT feature, least(10 * below // products, 9)::INTEGER AS bin_no, min(value) AS low, max(value) AS high,
        count(*) FILTER (NOT is_new) AS baseline_rows, count(*) FILTER (is_new) AS new_rows
    FROM ranked
    GROUP BY ALL
),
shares AS (
    SELECT *, (baseline_rows + 0.5)::DOUBLE / sum(baseline_rows + 0.5) OVER (PARTITION BY feature) AS expected,
        (new_rows + 0.5)::DOUBLE / sum(new_rows + 0.5) OVER (PARTITION BY feature) AS found
    FROM bins
),
shifts AS (SELECT * EXCLUDE (expected, found), (found - expected) * ln(found / expected) AS shift FROM shares)
SELECT *, sum(shift) OVER (PARTITION BY feature) AS feature_shift,
    CASE WHEN feature_shift >= 0.25 THEN 'refit' WHEN feature_shift >= 0.1 THEN 'watch' ELSE 'stable' END AS verdict
FROM shifts
