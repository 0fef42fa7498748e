SELECT
    merchant_id,
    min(merchant_name) AS merchant_name,
    count(*) AS source_rows,
    count(DISTINCT merchant_name) AS distinct_names
FROM merchants
GROUP BY merchant_id
