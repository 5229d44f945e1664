-- The latest offer per shop and SKU if it is priced, re-keyed by its format text.
WITH latest AS (
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY shop, sku ORDER BY captured_at DESC, offer_id DESC) = 1
)
SELECT offer_id, shop, sku AS original_sku, format_text AS sku, brand, price_text, captured_at
FROM latest
WHERE latest.sku IS NOT NULL AND price_text <> '0.0'
