-- Mean rent with and without each of four amenities.
WITH adverts AS (
    SELECT coalesce(try_cast(regexp_replace(price_text, '[^0-9]', '', 'g') AS DOUBLE), 0) AS price,
        lower(coalesce(title, '')) AS title, lower(coalesce(description, '')) AS description
    FROM rental_ads
),
flagged AS (
    SELECT price,
        regexp_matches(description, 'gimnasio|gym') OR contains(title, 'gimnasio') AS gym,
        contains(description, 'quinchos') OR contains(title, 'quinchos') AS barbecue,
        regexp_matches(description, 'lavanderia|lavandería') AS laundry,
        regexp_matches(description, 'areas verdes|áreas verdes|jardin') AS green_areas
    FROM adverts
)
SELECT amenity, present::INTEGER AS present,
    count(*) AS listings, avg(price) AS avg_price, format('${:,}', round(avg(price))::BIGINT) AS price_label
FROM flagged UNPIVOT (present FOR amenity IN (gym, barbecue, laundry, green_areas))
WHERE price BETWEEN 150000 AND 1500000
GROUP BY ALL
