SELECT order_id, order_delivered_customer_date, order_purchase_timestamp, delivery_days
FROM {{shared/order_features}}
