SELECT
    city_id,
    state_id,
    first(state_id) OVER (PARTITION BY city_id ORDER BY count(*) DESC, state_id) AS usual_state_id,
    count(*) AS transactions,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS city_share
FROM purchases
WHERE city_id IS NOT NULL AND state_id IS NOT NULL
GROUP BY city_id, state_id
QUALIFY state_id <> usual_state_id
