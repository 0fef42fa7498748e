SELECT
    if(installments > 1, 'With Installments', 'Without Installments') AS installment_type,
    count(*) AS transactions,
    round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS transactions_pct,
    sum(purchase_amount)::DOUBLE * 0.25 AS gross_profit,
    CASE WHEN gross_profit <> 0 THEN if(installment_type = 'With Installments', 11.45, 0)::DOUBLE END AS loss_pct
FROM purchases
GROUP BY installment_type
