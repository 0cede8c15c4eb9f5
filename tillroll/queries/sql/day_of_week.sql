SELECT order_id, order_purchase_timestamp, order_dayofweek
FROM {{shared/order_features}}
