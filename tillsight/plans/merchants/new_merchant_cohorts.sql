WITH counted AS (
    SELECT
        merchant_id,
        purchase_amount,
        date_trunc('month', min(purchase_date) OVER (PARTITION BY merchant_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, purchase_date) AS age,
        date_diff('month', cohort_month, max(purchase_date) OVER ()) AS last_age
    FROM purchases
    WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
), ages AS (
    SELECT cohort_month, count(DISTINCT merchant_id) AS cohort_size, unnest(range(last_age + 1)) AS age
    FROM counted
    GROUP BY cohort_month, last_age
)
SELECT
    cohort_month,
    age::INT AS age_months,
    cohort_size,
    count(DISTINCT merchant_id) AS active_merchants,
    active_merchants / cohort_size AS active_share,
    coalesce(sum(purchase_amount), 0)::DECIMAL(28, 2) AS revenue
FROM ages LEFT JOIN counted USING (cohort_month, age)
GROUP BY cohort_month, age, cohort_size
