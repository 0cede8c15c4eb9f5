SELECT order_id, order_item_id, payment_value AS paid,
       coalesce(payment_value, price + freight_value) AS payment_value
FROM {{shared/trimmed_sales}}
