WITH checked AS (
    SELECT
        date_trunc('month', purchase_date)::DATE AS month_start,
        days_waited,
        received_at < month_start + INTERVAL 1 MONTH + to_days(days_waited) AS in_time,
        purchase_amount
    FROM purchases, (VALUES (0), (1), (7), (30)) AS waits (days_waited)
    WHERE purchase_date IS NOT NULL
)
SELECT
    month_start,
    days_waited,
    count(*) FILTER (in_time) AS transactions,
    coalesce(sum(purchase_amount) FILTER (in_time), 0)::DECIMAL(28, 2) AS revenue,
    transactions / count(*) AS transaction_share,
    CASE WHEN sum(purchase_amount) > 0 THEN revenue / sum(purchase_amount) END AS revenue_share
FROM checked
GROUP BY month_start, days_waited
