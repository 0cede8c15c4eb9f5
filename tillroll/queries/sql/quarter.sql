SELECT order_id, order_purchase_timestamp, quarter
FROM {{shared/order_features}}
