SELECT state_id, city_id, merchant_id, sum(purchase_amount)::DECIMAL(28, 2) AS revenue
FROM purchases
GROUP BY state_id, city_id, merchant_id
QUALIFY row_number() OVER (PARTITION BY state_id, city_id ORDER BY revenue DESC, merchant_id) <= 3
ORDER BY state_id NULLS FIRST, city_id NULLS FIRST, revenue DESC, merchant_id
