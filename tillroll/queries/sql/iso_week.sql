SELECT order_id, order_purchase_timestamp, order_week
FROM {{shared/order_features}}
