SELECT count(*) AS records
FROM purchases
