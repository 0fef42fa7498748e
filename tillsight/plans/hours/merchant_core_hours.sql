WITH hourly AS (
    SELECT merchant_id, hour(purchase_date) AS hour, count(*) AS n
    FROM purchases
    WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    merchant_id,
    sum(n)::BIGINT AS transactions,
    opening::INT AS open_hour,
    span::INT AS hours_open,
    sum(if((hour + 24 - opening) % 24 < span, n, 0))::BIGINT AS covered
FROM hourly, range(24) AS clock (opening), range(1, 25) AS lengths (span)
GROUP BY merchant_id, opening, span
HAVING 5 * covered >= 4 * transactions
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY span, covered DESC, opening) = 1
