SELECT
    merchant_id,
    installments,
    coalesce(installments > 1, false) AS in_installments,
    if(in_installments, 'With Installments', 'Without Installments') AS installment_type
FROM purchases
