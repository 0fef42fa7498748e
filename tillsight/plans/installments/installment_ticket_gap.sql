WITH kinds AS (
    SELECT
        city_id,
        coalesce(category, 'Unknown category') AS category,
        coalesce(installments > 1, false) AS on_credit,
        count(*) AS n,
        sum(purchase_amount) / count(*) AS mean,
        if(count(DISTINCT purchase_amount) > 1, var_samp(purchase_amount), 0) AS variance
    FROM purchases
    WHERE purchase_amount IS NOT NULL
    GROUP BY ALL
    HAVING n >= 2
)
SELECT
    city_id,
    category,
    credit.n AS installment_count,
    cash.n AS cash_count,
    credit.mean AS installment_avg,
    cash.mean AS cash_avg,
    sqrt(credit.variance / credit.n + cash.variance / cash.n) AS standard_error,
    (credit.mean - cash.mean) / nullif(standard_error, 0) AS t_value
FROM (FROM kinds WHERE on_credit) AS credit
JOIN (FROM kinds WHERE NOT on_credit) AS cash USING (city_id, category)
