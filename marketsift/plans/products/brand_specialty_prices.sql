-- Mean unit price per brand and specialty. Values are whole millionths, so that rounding half up is exact.
WITH products AS (
    SELECT brand,
        (try_cast(replace(regexp_extract(format_text, '[0-9]+[.,][0-9]+'), ',', '.') AS DECIMAL(30, 6))
            * 1000000)::HUGEINT AS price_kg,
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
SELECT brand, specialty,
    ((2 * sum(price_kg) + 10000 * count(price_kg)) // (20000 * count(price_kg))) / 100 AS avg_price_kg,
    count(*) AS products
FROM products
GROUP BY brand, specialty
