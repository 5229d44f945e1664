-- Each rent text read strictly, as all its digits and as its first amount.
WITH bare AS (
    SELECT *, translate(replace(replace(price_text, '$', ''), '/mes', ''), '.,' || chr(10), '') AS undecorated,
        regexp_extract(price_text, '[0-9][0-9.,]*') AS amount
    FROM rental_ads
),
readings AS (
    SELECT ad_id, price_text,
        coalesce(try_cast(regexp_extract(undecorated, '^[\s\v\x{85}\p{Z}]*([0-9]+)[\s\v\x{85}\p{Z}]*$', 1)
                          AS DOUBLE), 0) AS strict_price,
        coalesce(try_cast(regexp_replace(price_text, '[^0-9]', '', 'g') AS DOUBLE), 0) AS digits_price,
        coalesce(try_cast(regexp_replace(amount, '[^0-9]', '', 'g') AS DOUBLE), 0) AS first_amount
    FROM bare
)
SELECT *, strict_price = digits_price AND digits_price = first_amount AS agree FROM readings
