SELECT * REPLACE (coalesce(category, 'Unknown category') AS category)
FROM purchases
