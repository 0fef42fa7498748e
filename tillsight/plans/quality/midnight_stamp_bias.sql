SELECT
    category,
    count(*) AS transactions,
    count(*) FILTER (stamped) AS stamped_transactions,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    sum(if(stamped, 0, purchase_amount))::DECIMAL(28, 2) AS unstamped_revenue,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, hour)::INT AS revenue_rank,
    row_number() OVER (PARTITION BY category ORDER BY unstamped_revenue DESC, hour)::INT AS unstamped_revenue_rank
FROM (
    SELECT
        coalesce(category, 'Unknown category') AS category,
        hour(purchase_date) AS hour,
        purchase_date::TIME = TIME '00:00' AS stamped,
        purchase_amount
    FROM purchases
    WHERE purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
)
GROUP BY category, hour
QUALIFY hour = 0
