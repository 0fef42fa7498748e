SELECT
    city_id,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    revenue::DOUBLE * 0.25 - sum(if(installments > 1, purchase_amount, 0))::DOUBLE * 0.25 * 0.229 * 0.5 AS net_profit,
    round(net_profit / nullif(revenue, 0) * 100, 1) AS margin_pct
FROM purchases
WHERE purchase_amount IS NOT NULL
GROUP BY city_id
