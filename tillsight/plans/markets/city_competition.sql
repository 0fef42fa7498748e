WITH sellers AS (
    SELECT city_id, coalesce(category, 'Unknown category') AS category, merchant_id, sum(purchase_amount) AS own
    FROM purchases
    WHERE merchant_id IS NOT NULL AND city_id IS NOT NULL AND purchase_amount > 0
    GROUP BY ALL
), shares AS (
    SELECT *, own / sum(own) OVER market AS share, row_number() OVER (market ORDER BY own DESC) AS place
    FROM sellers
    WINDOW market AS (PARTITION BY city_id, category)
)
SELECT
    city_id,
    category,
    count(*) AS merchants,
    sum(own)::DECIMAL(28, 2) AS revenue,
    sum(own) / count(*) AS revenue_per_merchant,
    sum(own) FILTER (place <= 5) / sum(own) AS top5_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY ALL
