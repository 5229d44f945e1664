-- Week by week, the type that each field needs, and when it is added, widens, vanishes or returns.
WITH RECURSIVE documents AS (
    SELECT CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', json(doc), NULL) END AS value FROM catalog_docs
),
members(week_start, names, value, type) AS (
    SELECT date_trunc('week', try_cast(regexp_extract(value ->> 'fecha_captura', '^\d{4}-\d\d-\d\d') AS DATE))::DATE,
        []::VARCHAR[], value, 'object'
    FROM documents
    UNION ALL
    SELECT week_start, list_append(names, name), member,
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
        SELECT week_start, names, unnest(json_keys(value)) AS name, unnest(json_extract(value, '$.*')) AS member
        FROM members
        WHERE type = 'object'
    )
),
weekly AS (
    SELECT week_start, names, count(*) AS filled, list_sort(list(DISTINCT type)) AS own
    FROM members
    WHERE len(names) > 0 AND type IS NOT NULL
    GROUP BY week_start, names
),
history AS (
    SELECT weeks.week_start, fields.names, coalesce(filled, 0) AS filled, own,
        list_sort(list_distinct(flatten(list(coalesce(own, [])) OVER so_far))) AS merged
    FROM (SELECT DISTINCT week_start FROM weekly) AS weeks
    CROSS JOIN (SELECT DISTINCT names FROM weekly) AS fields
    LEFT JOIN weekly ON weekly.week_start IS NOT DISTINCT FROM weeks.week_start AND weekly.names = fields.names
    WINDOW so_far AS (PARTITION BY fields.names ORDER BY weeks.week_start NULLS FIRST)
),
typed AS (
    SELECT week_start, names, filled,
        CASE WHEN len(own) = 1 THEN own[1] WHEN own = ['bigint', 'double'] THEN 'double' WHEN filled > 0 THEN 'string'
        END AS period_type,
        CASE WHEN len(merged) = 1 THEN merged[1] WHEN merged = ['bigint', 'double'] THEN 'double' ELSE 'string'
        END AS merged_type
    FROM history
    WHERE len(merged) > 0
)
SELECT week_start, array_to_string(names, '.') AS path, filled, period_type, merged_type,
    CASE
        WHEN filled = 0 THEN 'vanished'
        WHEN lag(filled) OVER of_field IS NULL THEN 'added'
        WHEN lag(merged_type) OVER of_field <> merged_type THEN 'widened'
        WHEN lag(filled) OVER of_field = 0 THEN 'returned'
    END AS change
FROM typed
WINDOW of_field AS (PARTITION BY names ORDER BY week_start NULLS FIRST)
QUALIFY filled > 0 OR lag(filled) OVER of_field > 0
