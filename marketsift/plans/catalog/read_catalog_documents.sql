-- The catalogue's two record shapes as one typed table.
WITH objects AS (
    SELECT doc_id, CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
    FROM catalog_docs
)
SELECT doc_id, doc IS NOT NULL AS readable,
    coalesce(if(json_type(doc, 'item') = 'VARCHAR', doc ->> 'item', NULL),
             if(json_type(doc, 'identificador') = 'VARCHAR', doc ->> 'identificador', NULL)) AS name,
    if(json_type(doc, 'valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'valor' AS DOUBLE), NULL) AS price,
    if(json_type(doc, 'categoria') = 'VARCHAR', doc ->> 'categoria', NULL) AS category,
    if(json_type(doc, 'grupo') = 'VARCHAR', doc ->> 'grupo', NULL) AS team,
    try_strptime(regexp_extract(doc ->> 'fecha_captura', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                 '%Y-%m-%d %H:%M:%S') AS captured_at
FROM objects
