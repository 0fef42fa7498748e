SELECT
    city_id,
    coalesce(installments > 1, false) AS in_installments,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    revenue::DOUBLE * 0.25 AS gross_profit,
    if(in_installments, gross_profit * 0.229 * 0.5, 0) AS default_loss,
    gross_profit - default_loss AS net_profit
FROM purchases
WHERE purchase_amount IS NOT NULL
GROUP BY city_id, in_installments
