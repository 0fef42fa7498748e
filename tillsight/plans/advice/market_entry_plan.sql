WITH counted AS (
    SELECT * REPLACE (coalesce(category, 'Unknown category') AS category)
    FROM purchases
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
), cities AS (
    SELECT city_id, sum(purchase_amount) AS total, sum(if(installments > 1, purchase_amount, 0))::DOUBLE * 0.25 AS gross
    FROM counted GROUP BY ALL
), categories AS (
    SELECT DISTINCT ON (city_id) city_id, category, count(*) AS n FROM counted GROUP BY ALL ORDER BY n DESC, category
), months AS (
    SELECT DISTINCT ON (city_id)
        city_id, date_trunc('month', purchase_date)::DATE AS peak_month, sum(purchase_amount) AS total
    FROM counted GROUP BY ALL ORDER BY total DESC, peak_month
), windows AS (
    SELECT DISTINCT ON (city_id)
        city_id, open_hour, sum(if((hour(purchase_date) + 24 - open_hour) % 24 < 10, purchase_amount, 0)) AS total
    FROM counted, range(24) AS clock (open_hour) GROUP BY ALL ORDER BY total DESC, open_hour
)
SELECT
    city_id,
    cities.total::DECIMAL(28, 2) AS revenue,
    row_number() OVER (ORDER BY cities.total DESC, city_id)::INT AS revenue_rank,
    category AS top_category,
    peak_month,
    open_hour::INT AS open_hour,
    windows.total::DECIMAL(28, 2) AS window_revenue,
    gross - gross * 0.229 * 0.5 AS installment_net_profit
FROM cities JOIN categories USING (city_id) JOIN months USING (city_id) JOIN windows USING (city_id)
