SELECT
    purchase_date AS "Date",
    state_id AS "State_ID",
    city_id AS "City",
    merchant_id AS "Merchant_ID",
    category AS "Category",
    purchase_amount AS "Amount"
FROM purchases
