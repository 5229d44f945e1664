-- Mean rent per city and overall, by rooms, and in the two cities by amenity.
WITH adverts AS (
    SELECT try_cast(regexp_replace(price_text, '[^0-9]', '', 'g') AS DOUBLE) AS price,
        CASE WHEN contains(address, 'La Serena') THEN 'La Serena'
             WHEN contains(address, 'Coquimbo') THEN 'Coquimbo' ELSE 'Otras zonas' END AS own_city,
        lower(title || ' ' || coalesce(description, '')) AS words,
        list_transform([bedrooms_text, bathrooms_text, parking_text],
            lambda text: coalesce(try_cast(regexp_replace(text, '[^0-9]', '', 'g') AS INTEGER), 0)) AS rooms
    FROM rental_ads
    WHERE NOT regexp_full_match(title, '[\s\v\x{85}\p{Z}]*')
),
amenities(feature, keywords) AS (
    VALUES ('gym', 'gimnasio|gym'), ('barbecue', 'quincho|asador'), ('terrace', 'terraza|balcon|balcón'),
        ('laundry', 'lavanderia|lavandería|logia'), ('pets', 'mascota|pet friendly')
),
features AS (
    SELECT price, city, unnest(['bedrooms', 'bathrooms', 'parking', 'all']) AS feature, unnest(rooms) AS amount
    FROM (SELECT *, unnest([own_city, 'all']) AS city FROM adverts)
    UNION ALL
    SELECT price, own_city, feature, regexp_matches(words, keywords)::INTEGER
    FROM adverts, amenities
    WHERE own_city != 'Otras zonas'
)
SELECT city, feature, amount,
    count(*) AS listings, avg(price) AS avg_price, format('${:,}', round(avg(price))::BIGINT) AS price_label
FROM features
WHERE price BETWEEN 150000 AND 1500000
GROUP BY ALL
