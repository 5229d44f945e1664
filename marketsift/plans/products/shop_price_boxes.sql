-- The box plot figures of each shop's euro prices.
WITH offers AS (
    SELECT shop,
        try_cast(regexp_extract(price_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1) AS DOUBLE)
            / if(currency = 'CLP', 980, 1) AS price_eur
    FROM raw_products
    WHERE price_eur IS NOT NULL
),
boxes AS (
    SELECT shop, quantile_cont(price_eur, 0.25) AS q1, quantile_cont(price_eur, 0.5) AS median,
        quantile_cont(price_eur, 0.75) AS q3
    FROM offers
    GROUP BY shop
),
fenced AS (
    SELECT *, price_eur BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM offers JOIN boxes USING (shop)
)
SELECT shop, count(*) AS offers, q1, median, q3, min(price_eur) FILTER (inside) AS low_whisker,
    max(price_eur) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY shop, q1, median, q3
