SELECT
    open_hour,
    close_hour,
    close_hour - open_hour AS hours_open,
    coalesce(sum(purchase_amount), 0)::DECIMAL(28, 2) AS revenue,
    round(1000 * revenue / (SELECT nullif(sum(purchase_amount), 0) FROM purchases)) / 10 AS revenue_pct,
    revenue / hours_open AS revenue_per_hour
FROM (VALUES (8, 22), (9, 21), (10, 20)) AS windows (open_hour, close_hour)
LEFT JOIN purchases ON hour(purchase_date) >= open_hour AND hour(purchase_date) < close_hour
GROUP BY open_hour, close_hour
