-- Per field, how many documents have a value of its prevailing type, and the range of those values.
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
),
cells AS (
    SELECT array_to_string(names, '.') AS path, column_type,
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
    FROM kinds JOIN reached USING (names)
    WHERE column_type = 'string' OR (column_type <> 'object' AND kind = common)
),
counted AS (
    SELECT path, column_type, if(is_number, try_cast(text AS DOUBLE), NULL) AS number,
        if(isfinite(number), number, NULL) AS finite, if(is_number, NULL, text) AS words, count(*) AS times
    FROM cells
    GROUP BY ALL
)
SELECT path, column_type, sum(times)::BIGINT AS filled,
    (SELECT count(value) FROM members WHERE len(names) = 0) - filled AS missing, count(*) AS distinct_values,
    min(finite) AS min_number, sum(finite * times) / sum(times) FILTER (finite IS NOT NULL) AS mean_number,
    max(finite) AS max_number, max(length(words))::INTEGER AS longest_text,
    first(words ORDER BY times DESC, words) FILTER (words IS NOT NULL) AS commonest_text
FROM counted
GROUP BY path, column_type
ORDER BY path
