WITH totals AS (
    SELECT merchant_id, sum(purchase_amount)::DECIMAL(28, 2) AS revenue
    FROM purchases WHERE merchant_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
)
SELECT
    merchant_id,
    revenue,
    row_number() OVER by_size AS revenue_rank,
    (sum(revenue) OVER by_size)::DECIMAL(28, 2) AS running_revenue,
    running_revenue / sum(revenue) OVER () AS running_share,
    (running_revenue - revenue) * 5 < sum(revenue) OVER () * 4 AS in_core
FROM totals
WINDOW by_size AS (ORDER BY revenue DESC, merchant_id)
