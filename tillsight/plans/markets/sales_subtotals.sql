WITH cleaned AS (
    SELECT
        * REPLACE (coalesce(category, 'Unknown category') AS category),
        date_trunc('month', purchase_date)::DATE AS month_start
    FROM purchases
)
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(state_id) = 0, 'state', NULL),
        if(grouping(city_id) = 0, 'city', NULL),
        if(grouping(month_start) = 0, 'month', NULL),
        if(grouping(category) = 0, 'category', NULL)
    ), ''), 'total') AS grain,
    state_id,
    city_id,
    month_start,
    category,
    count(*) AS transactions,
    count(DISTINCT merchant_id) AS merchants,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    sum(purchase_amount) / count(purchase_amount) AS avg_ticket
FROM cleaned
GROUP BY ROLLUP (state_id, city_id), CUBE (month_start, category)
HAVING count(*) > 0
