WITH ranked AS (
    SELECT
        strftime(purchase_date, '%b %Y') AS month_year,
        city_id,
        merchant_id,
        sum(purchase_amount) AS revenue,
        count(*) AS transactions,
        row_number() OVER (PARTITION BY month_year, city_id ORDER BY revenue DESC, merchant_id) AS place
    FROM purchases
    GROUP BY month_year, city_id, merchant_id
)
SELECT
    month_year AS "Month",
    city_id AS "City",
    coalesce(name, merchant_id) AS "Merchant",
    format('{:,.0f}', revenue::DOUBLE) AS "Total_Sales",
    format('{:,}', transactions) AS "No_of_sales"
FROM ranked
LEFT JOIN (SELECT merchant_id, min(merchant_name) AS name FROM merchants GROUP BY ALL) USING (merchant_id)
WHERE place <= 5
ORDER BY month_year NULLS FIRST, city_id NULLS FIRST, place
