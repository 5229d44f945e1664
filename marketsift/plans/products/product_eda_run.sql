-- A summary of each numeric and coded column of the cleaned offers.
WITH products AS (
    SELECT offer_id, sku, shop, brand, format_text,
        try_cast(replace(regexp_replace(price_text, '[^0-9.,]', '', 'g'), ',', '.') AS DOUBLE) AS price,
        try_cast(regexp_extract(rating_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1) AS DOUBLE) AS rating,
        try_cast(regexp_extract(reviews_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9]+)[\s\v\x{85}\p{Z}]*$', 1) AS INTEGER) AS reviews,
        try_cast(replace(regexp_extract(format_text, '[0-9]+[.,][0-9]+'), ',', '.') AS DOUBLE) AS price_kg,
        CASE WHEN regexp_matches(format_text, '(?i)hypoallergenic') THEN 'Hypoallergenic'
             WHEN regexp_matches(format_text, '(?i)gastrointestinal|gastroenteric|biome') THEN 'Digestive'
             WHEN regexp_matches(format_text, '(?i)metabolic|weight|obesity') THEN 'Weight management'
             WHEN regexp_matches(format_text, '(?i)atopic|sensitives') THEN 'Dermatological'
             WHEN regexp_matches(format_text, '(?i)struvite|urinary') THEN 'Urinary'
             WHEN regexp_matches(format_text, '(?i)mobility|j/d') THEN 'Joint Care'
             ELSE 'General Care' END AS specialty
    FROM raw_products
    WHERE sku NOT IN ('', 'Sin ID', 'Sin nombre')
),
brands AS (
    SELECT brand, row_number() OVER (ORDER BY brand IS NULL, count(*) DESC, brand) - 1 AS brand_code
    FROM products
    GROUP BY brand
),
specialties AS (
    SELECT specialty, row_number() OVER (ORDER BY specialty IS NULL, count(*) DESC, specialty) - 1 AS specialty_code
    FROM products
    GROUP BY specialty
),
coded AS (
    SELECT brand_code, price, rating, reviews, price_kg, specialty_code
    FROM products
    JOIN brands ON products.brand IS NOT DISTINCT FROM brands.brand
    JOIN specialties USING (specialty)
)
SELECT column_name, count(value) AS filled, (SELECT count(*) FROM products) - count(value) AS missing,
    avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM unnest(['brand_code', 'price', 'rating', 'reviews', 'price_kg', 'specialty_code']) AS names(column_name)
LEFT JOIN (UNPIVOT coded ON COLUMNS(*) INTO NAME column_name VALUE value) USING (column_name)
GROUP BY column_name
