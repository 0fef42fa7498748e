WITH hourly AS (
    SELECT
        coalesce(category, 'Unknown category') AS category,
        hour(purchase_date) AS hour,
        sum(purchase_amount) AS revenue
    FROM purchases
    GROUP BY ALL
)
SELECT category AS "Product_Category", printf('%02d00', hourly.hour) AS "Hour"
FROM hourly
QUALIFY row_number() OVER (PARTITION BY category ORDER BY revenue DESC, hourly.hour) <= 3
ORDER BY category, revenue DESC, hourly.hour
