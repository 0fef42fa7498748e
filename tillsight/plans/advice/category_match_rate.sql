WITH cleaned AS (
    SELECT merchant_id, city_id, coalesce(category, 'Unknown category') AS category FROM purchases
), busiest AS (
    SELECT merchant_id FROM cleaned GROUP BY merchant_id ORDER BY count(*) DESC, merchant_id LIMIT 20
), main_city AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, city_id, count(*) AS n
    FROM cleaned GROUP BY ALL ORDER BY n DESC, city_id
), main_category AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, category, count(*) AS n
    FROM cleaned GROUP BY ALL ORDER BY n DESC, category
), city_category AS (
    SELECT DISTINCT ON (city_id) city_id, category, count(*) AS n
    FROM cleaned GROUP BY ALL ORDER BY n DESC, category
)
SELECT
    count(*) AS merchants,
    count(*) FILTER (main_category.category = city_category.category) AS matching,
    round(1000 * matching / nullif(count(*), 0)) / 10 AS match_pct
FROM busiest
JOIN main_city USING (merchant_id)
JOIN main_category USING (merchant_id)
JOIN city_category USING (city_id)
