-- One row per column of the inferred table. A name that is taken in any spelling gets a number.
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
fields AS (
    SELECT names, count(type) AS "values", coalesce(string_agg(DISTINCT type, ' ' ORDER BY type), '') AS seen,
        CASE WHEN min(type) = max(type) THEN seen WHEN seen = 'bigint double' THEN 'double' ELSE 'string'
        END AS column_type
    FROM members
    GROUP BY names
),
leaves AS (
    SELECT *, array_to_string(names, '.') AS path,
        row_number() OVER (PARTITION BY lower(path) ORDER BY names)
            + (lower(path) IN ('', 'doc_id', '_misfits'))::INTEGER AS number
    FROM fields
    ANTI JOIN fields AS holder
        ON holder.column_type <> 'object' AND holder.names = fields.names[:-2][:len(holder.names)]
    WHERE column_type <> 'object'
)
SELECT path, if(number > 1, path || '_' || number, path) AS column_name, column_type, seen, "values" FROM leaves
