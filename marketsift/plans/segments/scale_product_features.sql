-- The features of the complete products, divided by their standard deviations.
SELECT product_id,
    coalesce(price_kg / nullif(stddev_samp(price_kg) OVER (), 0), 0) AS scaled_price_kg,
    coalesce(rating / nullif(stddev_samp(rating) OVER (), 0), 0) AS scaled_rating,
    coalesce(reviews / nullif(stddev_samp(reviews) OVER (), 0), 0) AS scaled_reviews,
    coalesce(price / nullif(stddev_samp(price) OVER (), 0), 0) AS scaled_price
FROM product_metrics
WHERE isfinite(price_kg) AND isfinite(rating) AND reviews IS NOT NULL AND isfinite(price)
