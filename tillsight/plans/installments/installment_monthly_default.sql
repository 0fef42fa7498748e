SELECT
    coalesce(category, 'Unknown category') AS category,
    installments,
    count(*) AS transactions,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue,
    1 - pow(0.771, installments) AS default_probability,
    revenue * default_probability * 0.5 AS expected_loss,
    revenue::DOUBLE * 0.25 - expected_loss AS net_profit
FROM purchases
WHERE purchase_amount IS NOT NULL AND installments BETWEEN 2 AND 60
GROUP BY 1, 2
