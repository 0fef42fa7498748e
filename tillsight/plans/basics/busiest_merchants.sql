SELECT merchant_id, count(*) AS transactions
FROM purchases
GROUP BY merchant_id
ORDER BY transactions DESC, merchant_id
LIMIT 20
