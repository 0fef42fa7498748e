WITH counted AS (
    SELECT city_id, hour(purchase_date)::INT AS hour_of_day, dayname(purchase_date) AS weekday, purchase_amount
    FROM purchases
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL AND purchase_amount IS NOT NULL
)
SELECT
    city_id,
    hour_of_day,
    sum(if(weekday = 'Monday', purchase_amount, 0))::DECIMAL(28, 2) AS mon,
    sum(if(weekday = 'Tuesday', purchase_amount, 0))::DECIMAL(28, 2) AS tue,
    sum(if(weekday = 'Wednesday', purchase_amount, 0))::DECIMAL(28, 2) AS wed,
    sum(if(weekday = 'Thursday', purchase_amount, 0))::DECIMAL(28, 2) AS thu,
    sum(if(weekday = 'Friday', purchase_amount, 0))::DECIMAL(28, 2) AS fri,
    sum(if(weekday = 'Saturday', purchase_amount, 0))::DECIMAL(28, 2) AS sat,
    sum(if(weekday = 'Sunday', purchase_amount, 0))::DECIMAL(28, 2) AS sun
FROM (SELECT city_id, unnest(range(24))::INT AS hour_of_day FROM counted GROUP BY city_id)
LEFT JOIN counted USING (city_id, hour_of_day)
GROUP BY ALL
