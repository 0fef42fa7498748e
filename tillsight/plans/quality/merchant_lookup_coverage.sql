WITH classified AS (
    SELECT
        CASE
            WHEN merchant_id IS NULL THEN 'no_id'
            WHEN merchant_id IN (SELECT merchant_id FROM merchants WHERE merchant_name IS NOT NULL) THEN 'named'
            WHEN merchant_id IN (SELECT merchant_id FROM merchants) THEN 'unnamed'
            ELSE 'unlisted'
        END AS status,
        merchant_id,
        1 AS n,
        purchase_amount
    FROM purchases
    UNION ALL
    SELECT 'unused', merchant_id, 0, NULL
    FROM merchants ANTI JOIN purchases USING (merchant_id)
    WHERE merchant_id IS NOT NULL
)
SELECT
    status,
    count(DISTINCT merchant_id) AS merchant_ids,
    sum(n)::BIGINT AS transactions,
    sum(purchase_amount)::DECIMAL(28, 2) AS revenue
FROM classified
GROUP BY status
