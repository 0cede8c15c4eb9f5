SELECT order_id, order_purchase_timestamp, is_weekend
FROM {{shared/order_features}}
