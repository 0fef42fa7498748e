WITH counted AS (
    SELECT
        merchant_id,
        purchase_date::DATE AS day,
        coalesce(installments > 1, false) AS on_credit,
        purchase_amount AS amount
    FROM purchases
    WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
), adopters AS (
    SELECT merchant_id, min(day) FILTER (on_credit) AS start_day
    FROM counted
    GROUP BY merchant_id
    HAVING min(day) <= start_day - 90 AND start_day + 89 <= (SELECT max(day) FROM counted)
)
SELECT
    merchant_id,
    start_day,
    sum(if(NOT on_credit AND day - start_day BETWEEN -90 AND -1, amount, 0))::DECIMAL(28, 2) AS cash_before,
    sum(if(NOT on_credit AND day - start_day BETWEEN 0 AND 89, amount, 0))::DECIMAL(28, 2) AS cash_after,
    sum(if(on_credit AND day - start_day BETWEEN 0 AND 89, amount, 0))::DECIMAL(28, 2) AS installment_after,
    CASE WHEN cash_before > 0 THEN cash_after / cash_before END AS cash_ratio
FROM counted JOIN adopters USING (merchant_id)
GROUP BY merchant_id, start_day
