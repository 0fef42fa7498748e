SELECT merchant_id, format('{:,.0f}', sum(purchase_amount)::DOUBLE) AS revenue, format('{:,}', count(*)) AS transactions
FROM purchases
GROUP BY merchant_id
