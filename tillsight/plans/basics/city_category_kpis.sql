SELECT
    city_id,
    coalesce(category, 'Unknown category') AS category,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    count(*) AS transactions,
    sum(purchase_amount) / count(purchase_amount) AS avg_ticket
FROM purchases
GROUP BY ALL
