-- Each document's outcome and price.
WITH objects AS (
    SELECT doc_id, CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
    FROM catalog_docs
),
priced AS (
    SELECT *, translate(doc ->> 'valor', '£,', '') AS bare,
        CASE WHEN NOT json_exists(doc, '$.valor') THEN 0
             WHEN json_type(doc, 'valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(bare AS DOUBLE)
             WHEN json_type(doc, 'valor') = 'VARCHAR' THEN
                 try_cast(regexp_extract(bare, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9.]+)[\s\v\x{85}\p{Z}]*$', 1) AS DOUBLE)
        END AS price
    FROM objects
)
SELECT doc_id,
    CASE WHEN doc IS NULL THEN 'bad_document' WHEN price IS NULL THEN 'bad_price' ELSE 'loaded' END AS outcome,
    price
FROM priced
