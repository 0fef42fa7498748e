SELECT
    coalesce(category, 'Unknown category') AS "Category",
    format('{:,.0f}', sum(purchase_amount)::DOUBLE) AS "Revenue",
    format('{:,}', count(*)) AS "Transactions",
    format('{:,.0f}', sum(purchase_amount) / count(purchase_amount)) AS "Avg_Ticket"
FROM purchases
GROUP BY 1
ORDER BY sum(purchase_amount) DESC, 1
