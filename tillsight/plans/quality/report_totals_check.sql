WITH reports (report) AS (
    VALUES
        ('q5_cities_analysis'), ('q5_recommended_categories'), ('q5_seasonality'), ('q5_recommended_hours'),
        ('q5_installment_analysis')
), shown AS (
    SELECT report, count(*) AS n, round_even(sum(purchase_amount), 0) AS total
    FROM reports, purchases
    WHERE report <> 'q5_cities_analysis' OR city_id IS NOT NULL
    GROUP BY report, CASE report
        WHEN 'q5_cities_analysis' THEN city_id::VARCHAR
        WHEN 'q5_recommended_categories' THEN coalesce(category, 'Unknown category')
        WHEN 'q5_seasonality' THEN strftime(purchase_date, '%Y-%m')
        WHEN 'q5_recommended_hours' THEN strftime(purchase_date, '%H')
        ELSE if(installments > 1, 'with', 'without')
    END
)
SELECT
    report,
    count(n) AS report_rows,
    coalesce(sum(n), 0)::BIGINT AS shown_transactions,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS shown_revenue,
    (SELECT count(*) FROM purchases) - shown_transactions AS missing_transactions,
    ((SELECT coalesce(sum(purchase_amount), 0) FROM purchases) - shown_revenue)::DECIMAL(28, 2) AS revenue_gap
FROM reports LEFT JOIN shown USING (report)
GROUP BY report
