SELECT
    coalesce(name, merchant_id) AS merchant_name,
    count(*) AS merchant_ids,
    sum(n)::BIGINT AS transactions,
    sum(total) / sum(n) AS pooled_avg,
    min(total / n) AS lowest_avg,
    max(total / n) AS highest_avg
FROM (
    SELECT merchant_id, sum(purchase_amount) AS total, count(*) AS n
    FROM purchases WHERE merchant_id IS NOT NULL AND purchase_amount IS NOT NULL GROUP BY ALL
)
LEFT JOIN (SELECT merchant_id, min(merchant_name) AS name FROM merchants GROUP BY ALL) USING (merchant_id)
GROUP BY 1
HAVING merchant_ids > 1
