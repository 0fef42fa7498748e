WITH groups AS (
    SELECT
        date_trunc('month', purchase_date)::DATE AS month_start,
        coalesce(category, 'Unknown category') AS category,
        count(*) AS transactions,
        list(purchase_amount ORDER BY purchase_amount) AS amounts
    FROM purchases
    WHERE purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start,
    category,
    transactions,
    amounts[(25 * transactions + 99) // 100] AS p25,
    amounts[(50 * transactions + 99) // 100] AS p50,
    amounts[(75 * transactions + 99) // 100] AS p75,
    amounts[(99 * transactions + 99) // 100] AS p99
FROM groups
