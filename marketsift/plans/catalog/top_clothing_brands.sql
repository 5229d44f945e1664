-- The fifteen dearest clothing brands.
WITH objects AS (
    SELECT doc_id, CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
    FROM catalog_docs
),
clothes AS (
    SELECT regexp_extract(if(json_type(doc, 'identificador') = 'VARCHAR', doc ->> 'identificador', NULL),
                          '^[^ ]*') AS brand,
        if(json_type(doc, 'valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'valor' AS DOUBLE), NULL) AS price
    FROM objects
    WHERE (doc ->> 'categoria') = 'Ropa'
)
SELECT (row_number() OVER (ORDER BY round(avg(price), 9) DESC, brand NULLS FIRST))::INTEGER AS place,
    brand, count(*) AS products, avg(price) AS avg_price
FROM clothes
WHERE price > 5
GROUP BY brand
QUALIFY place <= 15
