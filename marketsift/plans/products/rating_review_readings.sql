-- Each identified offer's rating and review count, read strictly and leniently.
WITH readings AS (
    SELECT offer_id, shop, rating_text, reviews_text,
        try_cast(regexp_extract(rating_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1) AS DOUBLE)
            AS strict_rating,
        try_cast(replace(regexp_extract(rating_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.,]+)[\s\v\x{85}\p{Z}]*$', 1), ',', '.')
            AS DOUBLE) AS lenient_rating,
        try_cast(regexp_extract(reviews_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9]+)[\s\v\x{85}\p{Z}]*$', 1) AS INTEGER)
            AS strict_reviews,
        try_cast(regexp_replace(reviews_text, '[^0-9]', '', 'g') AS INTEGER) AS lenient_reviews,
        isfinite(try_cast(replace(regexp_replace(price_text, '[^0-9.,]', '', 'g'), ',', '.') AS DOUBLE))
            AND regexp_matches(format_text, '[0-9]+[.,][0-9]+') AS is_priced
    FROM raw_products
    WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
)
SELECT * EXCLUDE (is_priced),
    CASE WHEN is_priced AND strict_rating + strict_reviews IS NOT NULL THEN 'usable'
         WHEN is_priced AND lenient_rating + lenient_reviews IS NOT NULL THEN 'recovered'
         ELSE 'incomplete' END AS outcome
FROM readings
