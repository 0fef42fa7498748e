WITH counted AS (
    SELECT city_id, coalesce(category, 'Unknown category') AS category FROM purchases WHERE city_id IS NOT NULL
), pairs AS (
    SELECT coalesce(cells.n, 0) AS observed, cities.n * categories.n / (SELECT count(*) FROM counted) AS expected
    FROM (SELECT city_id, count(*) AS n FROM counted GROUP BY ALL) AS cities
    CROSS JOIN (SELECT category, count(*) AS n FROM counted GROUP BY ALL) AS categories
    LEFT JOIN (SELECT city_id, category, count(*) AS n FROM counted GROUP BY ALL) AS cells USING (city_id, category)
), totals AS (
    SELECT
        count(*) AS transactions,
        count(DISTINCT city_id) AS cities,
        count(DISTINCT category) AS categories,
        (SELECT sum((observed - expected) ^ 2 / expected) FROM pairs) AS statistic
    FROM counted
)
SELECT
    transactions,
    cities,
    categories,
    CASE WHEN least(cities, categories) > 1 THEN statistic END AS chi_square,
    sqrt(chi_square / (transactions * (least(cities, categories) - 1))) AS cramers_v
FROM totals
