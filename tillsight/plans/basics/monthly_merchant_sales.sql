SELECT
    date_trunc('month', purchase_date)::DATE AS month_start,
    city_id,
    merchant_id,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    count(*) AS transactions
FROM purchases
GROUP BY ALL
