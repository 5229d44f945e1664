-- The values that lack the type of nine tenths of their field, unless that type is text.
WITH RECURSIVE members(doc_id, names, value, type) AS (
    SELECT doc_id, []::VARCHAR[], CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', json(doc), NULL) END,
        'object'
    FROM catalog_docs
    UNION ALL
    SELECT doc_id, list_append(names, name), member,
        CASE
            WHEN regexp_full_match(member, '\{"\$number(Int|Long)":"-?\d+"\}') THEN 'bigint'
            WHEN regexp_full_match(member, '\{"\$numberDouble":"([-+.\deE]+|NaN|-?Infinity)"\}') THEN 'double'
            WHEN regexp_full_match(member, '\{"\$date":("\d{4}-[^"]+"|-?\d+|\{"\$numberLong":"-?\d+"\})\}')
                THEN 'timestamp'
            WHEN regexp_full_match(member, '\{"\$oid":"[\w-]*"\}') OR json_type(member) = 'VARCHAR' THEN 'string'
            WHEN json_type(member) LIKE '%BIGINT'
                THEN if(try_cast(member::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
            ELSE nullif(lower(json_type(member)), 'null')
        END
    FROM (
        SELECT doc_id, names, unnest(json_keys(value)) AS name, unnest(json_extract(value, '$.*')) AS member
        FROM members
        WHERE type = 'object'
    )
),
kinds AS (
    SELECT *, if(type = 'bigint', 'double', type) AS kind FROM members WHERE len(names) > 0 AND type IS NOT NULL
),
fields AS (
    SELECT names, mode(kind) AS common,
        CASE
            WHEN count(*) - list_max(map_values(histogram(kind))) > 0.1::DOUBLE * count(*) THEN 'string'
            WHEN common = 'double' AND NOT bool_or(type = 'double') THEN 'bigint'
            ELSE common
        END AS column_type
    FROM kinds
    GROUP BY names
),
reached AS (
    FROM fields
    ANTI JOIN fields AS holder
        ON holder.column_type <> 'object' AND holder.names = fields.names[:-2][:len(holder.names)]
)
SELECT doc_id, array_to_string(names, '.') AS path, column_type, type AS value_type, value::VARCHAR AS value
FROM kinds JOIN reached USING (names)
WHERE column_type <> 'string' AND kind <> common
