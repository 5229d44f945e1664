-- Every value of every document under its path, with the type that holds all values of that field.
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
    SELECT names,
        CASE
            WHEN min(type) = max(type) THEN min(type)
            WHEN bool_and(type IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
        END AS column_type
    FROM members
    GROUP BY names
),
reached AS (
    FROM fields
    ANTI JOIN fields AS holder
        ON holder.column_type <> 'object' AND holder.names = fields.names[:-2][:len(holder.names)]
),
cells AS (
    SELECT doc_id, array_to_string(names, '.') AS path, column_type,
        CASE
            WHEN type = 'timestamp' THEN strftime(
                coalesce(
                    epoch_ms(try_cast(regexp_extract(value, '":"?(-?\d+)"?\}+$', 1) AS BIGINT)),
                    try_cast((value ->> '/$date') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                ),
                '%Y-%m-%dT%H:%M:%S.%gZ'
            )
            WHEN type <> 'object' AND json_type(value) = 'OBJECT' THEN (value ->> '$.*')[1]
            ELSE value ->> '$'
        END AS text,
        type IN ('bigint', 'double') OR regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number
    FROM members JOIN reached USING (names)
    WHERE column_type <> 'object' AND type IS NOT NULL
)
SELECT doc_id, path, column_type,
    if(is_number, try_cast(text AS DOUBLE), NULL) AS number_value, if(is_number, NULL, text) AS text_value
FROM cells
