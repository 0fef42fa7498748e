WITH daily AS (
    SELECT
        city_id,
        purchase_date::DATE AS sales_day,
        count(*) AS transactions,
        sum(purchase_amount)::DECIMAL(28, 2) AS revenue
    FROM purchases
    WHERE purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, sum(earlier.revenue) / 28 AS baseline, today.revenue / baseline AS spike_ratio
FROM daily AS today
JOIN daily AS earlier ON today.city_id = earlier.city_id AND today.sales_day - earlier.sales_day BETWEEN 1 AND 28
GROUP BY today.city_id, today.sales_day, today.transactions, today.revenue
HAVING count(*) >= 14 AND sum(earlier.revenue) > 0 AND today.revenue * 28 > 3 * sum(earlier.revenue)
