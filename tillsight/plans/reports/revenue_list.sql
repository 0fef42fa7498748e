SELECT
    row_number() OVER (ORDER BY total DESC, merchant_id) AS record_no,
    nullif(merchant_id, '') AS merchant_id,
    nullif(coalesce(name, merchant_id), '') AS "Merchant",
    format('{:,.0f}', total::DOUBLE) AS "Revenue",
    format('{:,}', n) AS "Transactions"
FROM (SELECT merchant_id, sum(purchase_amount) AS total, count(*) AS n FROM purchases GROUP BY ALL)
LEFT JOIN (SELECT merchant_id, min(merchant_name) AS name FROM merchants GROUP BY ALL) USING (merchant_id)
WHERE merchant_id IS NOT NULL
