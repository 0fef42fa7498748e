WITH months AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month_start, sum(purchase_amount)::DECIMAL(28, 2) AS revenue
    FROM purchases
    WHERE purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, min(revenue) OVER () AS slowest, count(*) OVER () AS n FROM months
)
SELECT
    month_start,
    revenue,
    row_number() OVER (ORDER BY revenue DESC, month_start)::INT AS revenue_rank,
    revenue_rank = 1 AS is_peak,
    revenue_rank = n AS is_slowest,
    CASE WHEN slowest > 0 THEN round(1000 * (revenue - slowest) / slowest) / 10 END AS pct_above_slowest
FROM compared
