SELECT
    merchant_id, city_id, state_id, category, purchase_amount, purchase_date, installments,
    count(*) AS copies,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    (sum(purchase_amount) - min(purchase_amount))::DECIMAL(28, 2) AS surplus_revenue
FROM purchases
GROUP BY ALL
HAVING copies > 1
