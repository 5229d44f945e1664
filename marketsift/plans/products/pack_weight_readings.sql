-- Each pack weight read from the whole text and from its own unit.
SELECT offer_id, format_text,
    try_cast(replace(regexp_extract(format_text, '([0-9]+[.,]?[0-9]*)[\s\v]*[kK]?[gG]', 1), ',', '.') AS DOUBLE)
        / if(contains(format_text, 'g') AND NOT contains(format_text, 'kg'), 1000, 1) AS weight_kg,
    try_cast(replace(regexp_extract(format_text, '([0-9]+[.,]?[0-9]*)[\s\v]*[kK]?[gG]', 1), ',', '.') AS DOUBLE)
        / if(regexp_extract(format_text, '[0-9][.,]?[\s\v]*([kK]?)[gG]', 1) = '', 1000, 1) AS weight_by_unit_kg,
    weight_kg IS NOT DISTINCT FROM weight_by_unit_kg AS agree
FROM raw_products
