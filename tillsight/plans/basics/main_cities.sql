SELECT merchant_id, city_id, sum(purchase_amount)::DECIMAL(28, 2) AS revenue, count(*) AS transactions
FROM purchases
GROUP BY merchant_id, city_id
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY transactions DESC, city_id) = 1
