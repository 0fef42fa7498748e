WITH hourly AS (
    SELECT
        city_id,
        coalesce(category, 'Unknown category') AS category,
        hour(purchase_date) AS hour,
        sum(purchase_amount) AS total
    FROM purchases
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    city_id,
    category,
    hours_open,
    opening::INT AS open_hour,
    ((opening + hours_open) % 24)::INT AS close_hour,
    sum(if((hour + 24 - opening) % 24 < hours_open, total, 0))::DECIMAL(28, 2) AS revenue,
    CASE WHEN sum(total) > 0 THEN revenue / sum(total) END AS revenue_share
FROM hourly, range(24) AS clock (opening), (VALUES (10), (12), (14)) AS lengths (hours_open)
GROUP BY city_id, category, hours_open, opening
QUALIFY row_number() OVER (PARTITION BY city_id, category, hours_open ORDER BY revenue DESC, opening) = 1
