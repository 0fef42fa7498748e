WITH cleaned AS (
    SELECT city_id, coalesce(category, 'Unknown category') AS category, purchase_amount FROM purchases
), city_category AS (
    SELECT DISTINCT ON (city_id) city_id, category, count(*) AS n FROM cleaned GROUP BY ALL ORDER BY n DESC, category
), options AS (
    SELECT 'city' AS dimension, city_id, city_category.category, purchase_amount
    FROM cleaned JOIN city_category USING (city_id)
    UNION ALL
    SELECT 'category', NULL, category, purchase_amount FROM cleaned
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY sum(purchase_amount) DESC, city_id, category)::INT
        AS revenue_rank,
    city_id,
    category,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    count(*) AS transactions,
    sum(purchase_amount) / count(purchase_amount) AS avg_ticket
FROM options
GROUP BY dimension, city_id, category
QUALIFY revenue_rank <= if(dimension = 'city', 3, 2)
