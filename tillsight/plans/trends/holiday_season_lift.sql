WITH yearly AS (
    SELECT
        city_id,
        coalesce(category, 'Unknown category') AS category,
        year(purchase_date)::INT AS sales_year,
        (sum(purchase_amount) FILTER (month(purchase_date) >= 10))::DECIMAL(28, 2) AS season_revenue,
        (sum(purchase_amount) FILTER (month(purchase_date) < 10))::DECIMAL(28, 2) AS other_revenue
    FROM purchases
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN other_revenue > 0 THEN (season_revenue / 92) / (other_revenue / dayofyear(make_date(sales_year, 9, 30)))
    END AS daily_lift
FROM yearly
