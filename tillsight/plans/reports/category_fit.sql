WITH cleaned AS (
    SELECT merchant_id, city_id, coalesce(category, 'Unknown category') AS category FROM purchases
), busiest AS (
    SELECT merchant_id, count(*) AS n FROM cleaned GROUP BY merchant_id ORDER BY n DESC, merchant_id LIMIT 20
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
    merchant_id,
    format('{:,}', busiest.n) AS total_sales,
    city_id AS top_city,
    format('{:,}', main_city.n) AS top_city_sales,
    main_category.category AS merchant_top_category,
    format('{:,}', main_category.n) AS merchant_category_sales,
    city_category.category AS city_dominant_category,
    format('{:,}', city_category.n) AS city_category_sales,
    if(main_category.category = city_category.category, 'YES - Same category', 'NO - Different category') AS correlation
FROM busiest
JOIN main_city USING (merchant_id)
JOIN main_category USING (merchant_id)
JOIN city_category USING (city_id)
ORDER BY busiest.n DESC, merchant_id
