WITH names (column_name) AS (
    VALUES
        ('merchant_id'), ('city_id'), ('state_id'), ('category'), ('purchase_amount'), ('purchase_date'),
        ('installments')
), counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM purchases) ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT
    column_name,
    (SELECT count(*) FROM purchases) AS total_rows,
    ((SELECT count(*) FROM purchases) - coalesce(sum(n), 0))::BIGINT AS null_rows,
    count(n) AS distinct_values,
    coalesce(max(n), 0) AS top_value_rows
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
