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
)
SELECT
    file_name,
    record.line_no,
    nullif(record.texts[list_position([lower(name) FOR name IN header.texts], 'merchant_id')], '') AS merchant_id,
    nullif(record.texts[list_position([lower(name) FOR name IN header.texts], 'merchant_name')], '') AS merchant_name,
    len(record.fields) = len(header.fields) AND NOT record.unclosed AS well_formed
FROM parsed AS record
JOIN (FROM parsed WHERE line_no = 1) AS header USING (file_name)
WHERE record.line NOT IN ('', header.line)
