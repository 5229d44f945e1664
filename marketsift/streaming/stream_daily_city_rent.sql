-- Distinct records and their rents per day and city.
SELECT captured_at::DATE AS capture_day,
    CASE WHEN contains(lower(address), 'la serena') THEN 'La Serena'
         WHEN contains(lower(address), 'coquimbo') THEN 'Coquimbo' ELSE 'Otras zonas' END AS city,
    count(*) AS records, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT ON (record_id) * FROM listing_records)
WHERE price BETWEEN 150000 AND 1500000
GROUP BY ALL
