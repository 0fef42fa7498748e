WITH main_city AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, city_id, count(*) AS n
    FROM purchases GROUP BY ALL ORDER BY n DESC, city_id
), cities AS (
    SELECT DISTINCT ON (city_id) city_id, coalesce(category, 'Unknown category') AS city_category, count(*) AS n
    FROM purchases GROUP BY ALL ORDER BY n DESC, city_category
)
SELECT merchant_id, city_id AS top_city, city_category
FROM main_city JOIN cities USING (city_id)
