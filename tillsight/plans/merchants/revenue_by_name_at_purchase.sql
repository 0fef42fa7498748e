WITH named AS (
    SELECT
        merchant_id,
        purchase_amount,
        coalesce(
            (
                SELECT coalesce(if(removed, NULL, merchant_name), merchant_id)
                FROM merchant_updates
                WHERE merchant_id = purchases.merchant_id AND changed_at <= purchase_date
                ORDER BY changed_at DESC, update_id DESC
                LIMIT 1
            ),
            (SELECT min(merchant_name) FROM merchants WHERE merchant_id = purchases.merchant_id),
            merchant_id
        ) AS merchant_name
    FROM purchases
    WHERE merchant_id IS NOT NULL
)
SELECT merchant_id, merchant_name, count(*) AS transactions, sum(purchase_amount)::DECIMAL(28, 2) AS revenue
FROM named
GROUP BY ALL
