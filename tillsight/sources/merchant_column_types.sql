WITH split AS (
    SELECT file_name, line_no, line, regexp_extract_all(',' || line, ',("(?:\\"|[^"])*[^,]*|[^,]*)', 1) AS fields
    FROM merchant_lines
), parsed AS (
    SELECT
        *,
        [
            if(field LIKE '"%', replace(regexp_extract(field, '"((?:\\"|[^"])*)', 1), '\"', '"'), field)
            FOR field IN fields
        ] AS texts,
        regexp_full_match(replace(fields[-1], '\"', ''), '"[^"]*') AS unclosed
    FROM split
), cells AS (
    SELECT lower(unnest(header.texts)) AS column_name, nullif(unnest(record.texts), '') AS value
    FROM parsed AS record
    JOIN (FROM parsed WHERE line_no = 1) AS header USING (file_name)
    WHERE record.line NOT IN ('', header.line) AND len(record.fields) = len(header.fields) AND NOT record.unclosed
    UNION ALL
    SELECT lower(unnest(texts)), NULL FROM parsed WHERE line_no = 1
), fits AS (
    SELECT
        column_name,
        count(value) AS filled,
        count(try_cast(value AS INT)) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) AS ints,
        count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) AS bigints,
        count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS doubles,
        count(try_cast(value AS DATE)) FILTER (value SIMILAR TO '\d{4}-\d\d-\d\d' AND value >= '0001') AS dates,
        count(*) FILTER (lower(value) IN ('true', 'false')) AS booleans
    FROM cells
    GROUP BY column_name
)
SELECT
    column_name,
    filled,
    CASE filled
        WHEN 0 THEN 'string'
        WHEN ints THEN 'int'
        WHEN bigints THEN 'bigint'
        WHEN doubles THEN 'double'
        WHEN dates THEN 'date'
        WHEN booleans THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM fits
