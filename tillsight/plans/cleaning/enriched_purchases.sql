SELECT
    purchases.* REPLACE (coalesce(category, 'Unknown category') AS category),
    coalesce(name, merchant_id) AS merchant_name,
    strftime(purchase_date, '%b %Y') AS month_year,
    hour(purchase_date)::INT AS hour
FROM purchases
LEFT JOIN (SELECT merchant_id, min(merchant_name) AS name FROM merchants GROUP BY ALL) USING (merchant_id)
