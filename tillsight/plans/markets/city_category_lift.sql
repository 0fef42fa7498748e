WITH counted AS (
    SELECT city_id, coalesce(category, 'Unknown category') AS category FROM purchases WHERE city_id IS NOT NULL
)
SELECT
    city_id,
    category,
    coalesce(cells.n, 0) AS transactions,
    transactions / cities.n AS city_share,
    categories.n / total AS market_share,
    city_share / market_share AS lift
FROM (SELECT city_id, count(*) AS n FROM counted GROUP BY ALL) AS cities
CROSS JOIN (SELECT category, count(*) AS n, sum(n) OVER () AS total FROM counted GROUP BY category) AS categories
LEFT JOIN (SELECT city_id, category, count(*) AS n FROM counted GROUP BY ALL) AS cells USING (city_id, category)
