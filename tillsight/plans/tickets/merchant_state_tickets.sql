WITH pairs AS (
    SELECT
        merchant_id,
        state_id,
        count(*) AS transactions,
        sum(purchase_amount) / count(*) AS avg_ticket,
        sum(sum(purchase_amount)) OVER state / sum(count(*)) OVER state AS state_avg_ticket
    FROM purchases
    WHERE state_id IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY merchant_id, state_id
    WINDOW state AS (PARTITION BY state_id)
)
SELECT
    merchant_id,
    state_id,
    coalesce(name, merchant_id) AS merchant_name,
    transactions,
    avg_ticket,
    state_avg_ticket,
    avg_ticket / nullif(state_avg_ticket, 0) AS ticket_ratio
FROM pairs
LEFT JOIN (SELECT merchant_id, min(merchant_name) AS name FROM merchants GROUP BY ALL) USING (merchant_id)
WHERE merchant_id IS NOT NULL
