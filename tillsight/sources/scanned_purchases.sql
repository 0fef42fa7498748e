SELECT merchant_id, city_id, state_id, category, purchase_amount, purchase_date, installments, received_at
FROM purchases
