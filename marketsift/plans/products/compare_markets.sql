-- Mean euros per kilogram by brand.
WITH offers AS (
    SELECT *,
        try_cast(regexp_extract(price_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1) AS DOUBLE)
            / if(currency = 'CLP', 980, 1) AS price_eur,
        try_cast(replace(regexp_extract(format_text, '([0-9]+[.,]?[0-9]*)[\s\v]*[kK]?[gG]', 1), ',', '.') AS DOUBLE)
            / if(contains(format_text, 'g') AND NOT contains(format_text, 'kg'), 1000, 1) AS weight_kg,
        price_eur / nullif(weight_kg, 0) AS eur_per_kg
    FROM raw_products
)
SELECT brand, count(*) AS offers, count(eur_per_kg) AS priced, avg(eur_per_kg) AS avg_eur_per_kg
FROM offers
GROUP BY brand
