SELECT merchant_id, sum(purchase_amount)::DECIMAL(28, 2) AS revenue, count(*) AS transactions
FROM purchases
GROUP BY merchant_id
ORDER BY revenue DESC, merchant_id
