WITH unlisted AS (
    SELECT merchant_id, count(*) AS transactions, sum(purchase_amount)::DECIMAL(28, 2) AS revenue
    FROM purchases ANTI JOIN merchants USING (merchant_id)
    GROUP BY merchant_id
)
SELECT unlisted.merchant_id, merchants.merchant_id AS listed_as, merchant_name, transactions, revenue
FROM unlisted
JOIN merchants ON lower(trim(unlisted.merchant_id, ' ')) = lower(trim(merchants.merchant_id, ' '))
QUALIFY row_number() OVER (PARTITION BY unlisted.merchant_id ORDER BY listed_as, merchant_name) = 1
