SELECT order_id, order_purchase_timestamp, month_name
FROM {{shared/order_features}}
