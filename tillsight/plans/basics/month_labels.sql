SELECT merchant_id, purchase_date, strftime(purchase_date, '%b %Y') AS month_year
FROM purchases
