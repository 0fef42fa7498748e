WITH counted AS (
    SELECT city_id, date_trunc('month', purchase_date) AS month_start, purchase_amount
    FROM purchases
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
), calendar AS (
    SELECT
        city_id,
        unnest(generate_series(min(month_start), (SELECT max(month_start) FROM counted), INTERVAL 1 MONTH))
            AS month_start
    FROM counted
    GROUP BY city_id
), monthly AS (
    SELECT city_id, month_start::DATE AS month_start, coalesce(sum(purchase_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN counted USING (city_id, month_start)
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        (sum(revenue) OVER (city ROWS 2 PRECEDING))::DECIMAL(28, 2) AS trailing_revenue,
        lag(revenue) OVER city AS month_ago,
        lag(revenue, 12) OVER city AS year_ago
    FROM monthly
    WINDOW city AS (PARTITION BY city_id ORDER BY month_start)
)
SELECT
    * EXCLUDE (month_ago, year_ago),
    CASE WHEN month_ago > 0 THEN (revenue - month_ago) / month_ago END AS monthly_growth,
    CASE WHEN year_ago > 0 THEN (revenue - year_ago) / year_ago END AS yearly_growth
FROM compared
