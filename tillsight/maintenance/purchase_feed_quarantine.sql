SELECT
    record_id,
    batch_no,
    merchant_id,
    city_id,
    state_id,
    category,
    CASE
        WHEN regexp_full_match(amount_text, ' *-?\d{1,16}(\.\d\d?)? *')
        THEN try_cast(trim(amount_text) AS DECIMAL(18, 2))
    END AS purchase_amount,
    CASE
        WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            AND trim(date_text) >= '0001'
        THEN try_cast(trim(date_text) AS TIMESTAMP)
    END AS purchase_date,
    installments,
    amount_text IS NOT NULL AND purchase_amount IS NULL AS bad_amount,
    date_text IS NOT NULL AND purchase_date IS NULL AS bad_date,
    amount_text,
    date_text
FROM (SELECT * RENAME (purchase_amount AS amount_text, purchase_date AS date_text) FROM purchase_feed)
WHERE bad_amount OR bad_date
