SELECT merchant_id, purchase_date, hour(purchase_date)::INT AS hour
FROM purchases
