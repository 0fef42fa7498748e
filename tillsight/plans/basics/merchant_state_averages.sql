SELECT merchant_id, state_id, sum(purchase_amount) / count(purchase_amount) AS avg_ticket
FROM purchases
GROUP BY ALL
