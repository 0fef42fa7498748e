WITH cities AS (
    SELECT city_id, sum(purchase_amount)::DECIMAL(28, 2) AS revenue
    FROM purchases
    WHERE city_id IS NOT NULL AND purchase_amount IS NOT NULL AND installments > 1
    GROUP BY city_id
), scenarios AS (
    SELECT *, revenue * (margin_permille / 1000) AS gross
    FROM
        cities,
        (VALUES (150), (250), (350)) AS margins (margin_permille),
        (VALUES (100), (229), (400)) AS rates (default_permille),
        (VALUES ('profit'), ('principal')) AS bases (loss_basis)
)
SELECT
    city_id,
    margin_permille,
    default_permille,
    loss_basis,
    revenue,
    if(loss_basis = 'profit', gross, revenue) * (default_permille / 1000) * 0.5 AS default_loss,
    gross - default_loss AS net_profit,
    net_profit > 0 AS accept
FROM scenarios
