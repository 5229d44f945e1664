-- Each segment's size, mean features and brands.
WITH complete AS (
    SELECT *, count(*) OVER (PARTITION BY segment, brand_code) AS brand_size
    FROM labelled_products
    WHERE isfinite(price_kg) AND isfinite(rating) AND reviews IS NOT NULL AND isfinite(price)
)
SELECT segment, count(*) AS products, count(*) / (SELECT count(*) FROM complete) AS share,
    avg(price_kg) AS avg_price_kg, avg(rating) AS avg_rating, avg(reviews) AS avg_reviews,
    avg(price) AS avg_price, count(DISTINCT brand_code) AS brands,
    first(brand_code ORDER BY brand_size DESC, brand_code) AS top_brand_code
FROM complete
GROUP BY segment
