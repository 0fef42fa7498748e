WITH split AS (
    SELECT file_name, line_no, line, regexp_extract_all(',' || line, ',("(?:\\"|[^"])*[^,]*|[^,]*)', 1) AS fields
    FROM merchant_lines
), checked AS (
    SELECT
        file_name,
        [lower(trim(name, '"')) FOR name IN header.fields] AS names,
        record.line NOT IN ('', header.line) AS is_record,
        len(record.fields) <> len(header.fields)
            OR regexp_full_match(replace(record.fields[-1], '\"', ''), '"[^"]*') AS is_damaged
    FROM split AS record
    LEFT JOIN (FROM split WHERE line_no = 1) AS header USING (file_name)
)
SELECT
    file_name,
    names IS NOT NULL AS has_header,
    coalesce('merchant_id' IN names, false) AS has_merchant_id,
    coalesce('merchant_name' IN names, false) AS has_merchant_name,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_record AND is_damaged) AS damaged_records
FROM checked
GROUP BY file_name, names
