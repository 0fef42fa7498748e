WITH typed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(purchase_amount, ' *-?\d{1,16}(\.\d\d?)? *')
            THEN try_cast(trim(purchase_amount) AS DECIMAL(18, 2))
        END AS amount,
        CASE
            WHEN regexp_full_match(purchase_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                AND trim(purchase_date) >= '0001'
            THEN try_cast(trim(purchase_date) AS TIMESTAMP)
        END AS moment
    FROM purchase_feed
)
SELECT
    record_id,
    batch_no,
    merchant_id,
    city_id,
    state_id,
    category,
    amount AS purchase_amount,
    moment AS purchase_date,
    installments,
    typed.purchase_amount IS NOT NULL AND amount IS NULL AS bad_amount,
    typed.purchase_date IS NOT NULL AND moment IS NULL AS bad_date
FROM typed
