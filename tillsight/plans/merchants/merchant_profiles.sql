WITH cleaned AS (
    SELECT * REPLACE (coalesce(category, 'Unknown category') AS category) FROM purchases
), sizes AS (
    SELECT
        merchant_id,
        count(*) AS transactions,
        sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
        count(DISTINCT city_id) AS cities
    FROM cleaned GROUP BY ALL
), main_city AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, city_id AS top_city, count(*) AS n
    FROM cleaned WHERE city_id IS NOT NULL GROUP BY ALL ORDER BY n DESC, top_city
), main_category AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, category AS top_category, count(*) AS n
    FROM cleaned GROUP BY ALL ORDER BY n DESC, top_category
), city_favourite AS (
    SELECT DISTINCT ON (top_city) city_id AS top_city, category AS city_category, count(*) AS n
    FROM cleaned GROUP BY ALL ORDER BY n DESC, city_category
)
SELECT
    merchant_id,
    coalesce(name, merchant_id) AS merchant_name,
    transactions,
    revenue,
    cities,
    top_city,
    top_category,
    city_category,
    top_category = city_category AS same_category
FROM sizes
JOIN main_category USING (merchant_id)
LEFT JOIN main_city USING (merchant_id)
LEFT JOIN city_favourite USING (top_city)
LEFT JOIN (SELECT merchant_id, min(merchant_name) AS name FROM merchants GROUP BY ALL) USING (merchant_id)
