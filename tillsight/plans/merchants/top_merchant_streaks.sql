WITH listed AS (
    SELECT
        city_id,
        merchant_id,
        date_trunc('month', purchase_date)::DATE AS month_start,
        sum(purchase_amount) AS total,
        row_number() OVER (PARTITION BY city_id, month_start ORDER BY total DESC, merchant_id) AS place
    FROM purchases
    WHERE merchant_id IS NOT NULL AND city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY city_id, merchant_id, month_start
    QUALIFY place <= 5
), starts AS (
    SELECT city_id, merchant_id, month_start FROM listed
    EXCEPT
    SELECT city_id, merchant_id, (month_start + INTERVAL 1 MONTH)::DATE FROM listed
)
SELECT
    city_id,
    merchant_id,
    starts.month_start AS first_month,
    max(listed.month_start) AS last_month,
    count(*)::INT AS months,
    min(place)::INT AS best_rank,
    sum(total)::DECIMAL(28, 2) AS revenue
FROM listed ASOF JOIN starts USING (city_id, merchant_id, month_start)
GROUP BY ALL
