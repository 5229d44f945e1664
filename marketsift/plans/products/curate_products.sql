-- The identified offers with typed numbers, a specialty and a key.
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
)
SELECT *, brand || '_' || specialty || '_' || sku AS record_key FROM products
