SELECT merchant_id, coalesce(min(merchant_name), merchant_id) AS merchant_name
FROM (SELECT DISTINCT merchant_id FROM purchases)
LEFT JOIN merchants USING (merchant_id)
GROUP BY merchant_id
