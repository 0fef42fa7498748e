SELECT merchant_id, purchase_date, hour(purchase_date)::INT AS hour, strftime(purchase_date, '%H00') AS hour_label
FROM purchases
