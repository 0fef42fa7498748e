WITH cells AS (
    SELECT city_id, coalesce(category, 'Unknown category') AS category, hour(purchase_date) AS hour, count(*) AS n
    FROM purchases WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL
), profiles AS (
    SELECT *, sum(n * n) OVER (PARTITION BY city_id)::DOUBLE AS squares FROM cells
), pairs AS (
    SELECT a.city_id, b.city_id AS similar_city_id, sum(a.n * b.n) / sqrt(min(a.squares * b.squares)) AS similarity
    FROM profiles AS a JOIN profiles AS b USING (category, hour)
    WHERE a.city_id <> b.city_id
    GROUP BY ALL
)
SELECT
    city_id,
    row_number() OVER (PARTITION BY city_id ORDER BY round(similarity, 9) DESC, similar_city_id)::INT
        AS similarity_rank,
    similar_city_id,
    similarity
FROM pairs
QUALIFY similarity_rank <= 5
