SELECT
    date_trunc('month', purchase_date)::DATE AS month_start,
    city_id,
    merchant_id,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    count(*) AS transactions,
    row_number() OVER (PARTITION BY month_start, city_id ORDER BY revenue DESC, merchant_id)::INT AS revenue_rank
FROM purchases
GROUP BY month_start, city_id, merchant_id
QUALIFY revenue_rank <= 5
