SELECT
    merchant_id,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    sum(if(installments > 1, purchase_amount, 0))::DECIMAL(28, 2) AS installment_revenue,
    revenue::DOUBLE * 0.25 AS gross_profit,
    installment_revenue::DOUBLE * 0.25 * 0.229 * 0.5 AS default_loss,
    gross_profit - default_loss AS net_profit,
    100 * net_profit / nullif(revenue, 0) AS margin_pct
FROM purchases
WHERE merchant_id IS NOT NULL AND purchase_amount IS NOT NULL
GROUP BY merchant_id
