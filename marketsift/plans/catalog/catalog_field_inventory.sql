-- Which top-level fields occur with which JSON types, and how often.
WITH objects AS (
    SELECT doc_id, CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS doc
    FROM catalog_docs
)
SELECT key AS field,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
    count(*) AS documents,
    count(*) / (SELECT count(doc) FROM objects) AS share
FROM objects, json_each(doc)
GROUP BY 1, 2
