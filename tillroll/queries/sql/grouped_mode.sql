SELECT order_id, coalesce(payment_type, 'credit_card') AS payment_type
FROM (SELECT order_id, payment_type, count(payment_type) AS uses FROM payments GROUP BY ALL) counted
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uses DESC, counted.payment_type) = 1
