WITH cleaned AS (
    SELECT merchant_id, city_id, coalesce(category, 'Unknown category') AS category FROM purchases
)
SELECT 'merchant_id' AS grain, merchant_id, NULL::INT AS city_id, NULL::VARCHAR AS category, count(*) AS transactions
FROM cleaned GROUP BY merchant_id
UNION ALL
SELECT 'merchant_id,city_id', merchant_id, city_id, NULL, count(*) FROM cleaned GROUP BY merchant_id, city_id
UNION ALL
SELECT 'merchant_id,category', merchant_id, NULL, category, count(*) FROM cleaned GROUP BY merchant_id, category
UNION ALL
SELECT 'city_id,category', NULL, city_id, category, count(*) FROM cleaned GROUP BY city_id, category
