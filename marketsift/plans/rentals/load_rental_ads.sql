-- The adverts with a title and a price text, with stripped texts and numeric price and rooms.
SELECT
    ad_id,
    regexp_replace(title, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS title,
    coalesce(regexp_replace(address, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
             'Dirección no especificada') AS address,
    coalesce(regexp_replace(description, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
             'Sin descripción') AS description,
    coalesce(try_cast(regexp_replace(price_text, '[^0-9]', '', 'g') AS DOUBLE), 0) AS price,
    coalesce(try_cast(regexp_replace(bedrooms_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS bedrooms,
    coalesce(try_cast(regexp_replace(bathrooms_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS bathrooms,
    coalesce(try_cast(regexp_replace(parking_text, '[^0-9]', '', 'g') AS INTEGER), 0) AS parking,
    link, team, captured_at
FROM rental_ads
WHERE NOT regexp_full_match(title, '[\s\v\x{85}\p{Z}]*') AND NOT regexp_full_match(price_text, '[\s\v\x{85}\p{Z}]*')
