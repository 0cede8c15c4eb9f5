-- The payments, with NaN as null. It is found as text, as Parquet statistics hide it.
SELECT * REPLACE (
    if(payment_value::VARCHAR LIKE '%nan', NULL, payment_value) AS payment_value
)
FROM payments
