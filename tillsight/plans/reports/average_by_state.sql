WITH means AS (
    SELECT
        coalesce(name, merchant_id) AS merchant,
        state_id,
        sum(purchase_amount * 100) / (100 * count(purchase_amount)) AS mean
    FROM (SELECT merchant_id, state_id, purchase_amount::DECIMAL(28, 2) AS purchase_amount FROM purchases)
    LEFT JOIN (SELECT merchant_id, min(merchant_name) AS name FROM merchants GROUP BY ALL) USING (merchant_id)
    GROUP BY ALL
)
SELECT merchant AS "Merchant", state_id AS "State_ID", format('{:,.0f}', mean) AS "Average_Amount"
FROM means
ORDER BY mean DESC, merchant, state_id
