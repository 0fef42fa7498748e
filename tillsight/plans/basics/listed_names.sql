SELECT *, (SELECT min(merchant_name) FROM merchants WHERE merchant_id = purchases.merchant_id) AS merchant_name
FROM purchases
