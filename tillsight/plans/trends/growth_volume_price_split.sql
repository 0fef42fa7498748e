WITH monthly AS (
    SELECT
        coalesce(category, 'Unknown category') AS category,
        date_trunc('month', purchase_date)::DATE AS month_start,
        count(*) AS transactions,
        sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
        sum(purchase_amount) / count(*) AS ticket
    FROM purchases
    WHERE purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    later.* EXCLUDE (ticket),
    (later.revenue - earlier.revenue)::DECIMAL(28, 2) AS revenue_change,
    (later.transactions - earlier.transactions) * earlier.ticket AS volume_effect,
    (later.ticket - earlier.ticket) * later.transactions AS price_effect
FROM monthly AS later
JOIN monthly AS earlier
    ON later.category = earlier.category AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
