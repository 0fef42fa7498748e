WITH revenues AS (
    SELECT
        date_trunc('month', purchase_date)::DATE AS month_start,
        city_id,
        merchant_id,
        sum(purchase_amount) FILTER (received_at < date_trunc('month', purchase_date) + INTERVAL 1 MONTH) AS at_close,
        sum(purchase_amount) AS in_the_end
    FROM purchases
    WHERE merchant_id IS NOT NULL AND city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY month_start, city_id ORDER BY at_close DESC, merchant_id)::INT AS closing_place,
        row_number() OVER (PARTITION BY month_start, city_id ORDER BY in_the_end DESC, merchant_id)::INT AS final_place
    FROM revenues
)
SELECT
    month_start,
    city_id,
    merchant_id,
    CASE WHEN closing_place <= 5 AND at_close IS NOT NULL THEN closing_place END AS closing_rank,
    CASE WHEN final_place <= 5 THEN final_place END AS final_rank,
    at_close::DECIMAL(28, 2) AS closing_revenue,
    in_the_end::DECIMAL(28, 2) AS final_revenue
FROM ranked
WHERE closing_rank IS DISTINCT FROM final_rank
