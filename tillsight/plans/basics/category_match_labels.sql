WITH main_city AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, city_id, count(*) AS n
    FROM purchases GROUP BY ALL ORDER BY n DESC, city_id
), main_category AS (
    SELECT DISTINCT ON (merchant_id) merchant_id, coalesce(category, 'Unknown category') AS top_category, count(*) AS n
    FROM purchases GROUP BY ALL ORDER BY n DESC, top_category
), cities AS (
    SELECT DISTINCT ON (city_id) city_id, coalesce(category, 'Unknown category') AS city_category, count(*) AS n
    FROM purchases GROUP BY ALL ORDER BY n DESC, city_category
)
SELECT
    merchant_id,
    top_category,
    city_category,
    if(top_category = city_category, 'YES - Same category', 'NO - Different category') AS match_label
FROM main_city JOIN main_category USING (merchant_id) JOIN cities USING (city_id)
