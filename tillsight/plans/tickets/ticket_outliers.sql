WITH quartiles AS (
    SELECT
        merchant_id,
        list(purchase_amount ORDER BY purchase_amount)[(count(*) + 3) // 4] AS lower_quartile,
        list(purchase_amount ORDER BY purchase_amount)[(3 * count(*) + 3) // 4] AS upper_quartile,
        upper_quartile::DECIMAL(28, 2) - lower_quartile AS spread
    FROM purchases
    WHERE purchase_amount IS NOT NULL
    GROUP BY merchant_id
    HAVING count(*) >= 20
)
SELECT
    merchant_id,
    purchase_date,
    purchase_amount,
    lower_quartile,
    upper_quartile,
    if(purchase_amount > upper_quartile, 'high', 'low') AS side
FROM purchases JOIN quartiles USING (merchant_id)
WHERE purchase_amount NOT BETWEEN lower_quartile - 3 * spread AND upper_quartile + 3 * spread
