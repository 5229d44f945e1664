-- Named items and prices per category.
WITH objects AS (
    SELECT doc_id, CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
    FROM catalog_docs
),
items AS (
    SELECT if(json_type(doc, 'categoria') = 'VARCHAR', doc ->> 'categoria', NULL) AS category,
        coalesce(if(json_type(doc, 'item') = 'VARCHAR', doc ->> 'item', NULL),
                 if(json_type(doc, 'identificador') = 'VARCHAR', doc ->> 'identificador', NULL)) AS name,
        if(json_type(doc, 'valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'valor' AS DOUBLE), NULL) AS price
    FROM objects
    WHERE doc IS NOT NULL
)
SELECT category, count(name) AS named_items, avg(price) AS avg_price, min(price) AS min_price,
    max(price) AS max_price
FROM items
GROUP BY category
