SELECT order_id,
       count(*) AS payment_rows,
       coalesce(sum(payment_value), 0) AS payment_value,
       max(payment_installments) AS payment_installments,
       usual.payment_type
FROM {{shared/payment_rows}} paid JOIN {{grouped_mode}} usual USING (order_id)
GROUP BY order_id, usual.payment_type
