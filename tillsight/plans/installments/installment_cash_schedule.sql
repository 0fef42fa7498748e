WITH payments AS (
    SELECT
        merchant_id,
        purchase_date,
        installments,
        (purchase_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        unnest(range(installments)) AS step
    FROM purchases
    WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
        AND installments BETWEEN 2 AND 60
), monthly AS (
    SELECT
        merchant_id,
        (date_trunc('month', purchase_date) + to_months(step::INT))::DATE AS month_start,
        count(*) AS n,
        sum(cents // installments + if(step = installments - 1, cents % installments, 0)) AS due,
        sum(if(step = 0, cents, 0)) AS sold
    FROM payments
    GROUP BY ALL
)
SELECT
    merchant_id,
    month_start,
    n AS payments,
    (due::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS amount_due,
    ((sum(sold - due) OVER so_far)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS open_balance
FROM monthly
WINDOW so_far AS (PARTITION BY merchant_id ORDER BY month_start)
