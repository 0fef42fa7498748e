WITH cities AS (
    SELECT city_id, sum(purchase_amount) AS total, count(*) AS n, total / count(purchase_amount) AS mean
    FROM purchases GROUP BY city_id
), leading_category AS (
    SELECT DISTINCT ON (city_id)
        city_id, coalesce(category, 'Unknown category') AS name, count(*) AS n, sum(purchase_amount) AS total
    FROM purchases GROUP BY ALL ORDER BY n DESC, name
)
SELECT
    city_id AS "City",
    format('{:,.0f}', cities.total::DOUBLE) AS "Revenue",
    format('{:,}', cities.n) AS "Transactions",
    format('{:,.0f}', mean) AS "Avg_Ticket",
    name AS "Top_Category",
    format('{:,}', leading_category.n) AS "Top_Category_Transactions",
    format('{:,.0f}', leading_category.total::DOUBLE) AS "Top_Category_Revenue"
FROM cities
JOIN leading_category USING (city_id)
ORDER BY cities.total DESC, city_id
