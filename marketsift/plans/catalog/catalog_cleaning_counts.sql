-- Stored, valid and dear documents per team.
WITH objects AS (
    SELECT doc_id, CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
    FROM catalog_docs
),
items AS (
    SELECT if(json_type(doc, 'grupo') = 'VARCHAR', doc ->> 'grupo', NULL) AS team,
        coalesce(if(json_type(doc, 'item') = 'VARCHAR', doc ->> 'item', NULL),
                 if(json_type(doc, 'identificador') = 'VARCHAR', doc ->> 'identificador', NULL)) AS name,
        if(json_type(doc, 'valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'valor' AS DOUBLE), NULL) AS price
    FROM objects
    WHERE doc IS NOT NULL
)
SELECT team, count(*) AS documents, count(name) FILTER (price > 0) AS valid_items,
    documents - valid_items AS dropped, count(*) FILTER (price > 100) AS over_100
FROM items
GROUP BY team
