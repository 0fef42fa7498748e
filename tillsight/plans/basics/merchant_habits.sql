WITH cities AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, city_id AS top_city, count(*) AS top_city_transactions
    FROM purchases GROUP BY ALL ORDER BY top_city_transactions DESC, top_city
), categories AS (
    SELECT DISTINCT ON (merchant_id)
        merchant_id, coalesce(category, 'Unknown category') AS top_category, count(*) AS top_category_transactions
    FROM purchases GROUP BY ALL ORDER BY top_category_transactions DESC, top_category
)
SELECT * FROM cities JOIN categories USING (merchant_id)
