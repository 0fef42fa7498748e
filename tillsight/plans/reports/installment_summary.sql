WITH kinds AS (
    SELECT
        coalesce(installments > 1, false) AS on_credit,
        count(*) AS n,
        sum(purchase_amount)::DOUBLE AS revenue,
        revenue / count(purchase_amount) AS mean,
        revenue * 0.25 AS gross,
        if(on_credit, gross * 0.229 * 0.5, 0) AS loss
    FROM purchases
    GROUP BY on_credit
)
SELECT
    if(on_credit, 'With Installments', 'Without Installments') AS "Installment_Type",
    format('{:,}', n) AS "Transactions",
    format('{:,.0f}', revenue) AS "Total_Revenue",
    format('{:,.0f}', mean) AS "Avg_Ticket",
    format('{:,.0f}', gross) AS "Gross_Profit",
    format('{:,.0f}', loss) AS "Default_Loss",
    format('{:,.0f}', gross - loss) AS "Net_Profit",
    round((gross - loss) / nullif(revenue, 0) * 100, 1) AS "Profit_Margin_%"
FROM kinds
ORDER BY on_credit
