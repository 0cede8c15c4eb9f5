SELECT order_id, order_purchase_timestamp, season
FROM {{shared/order_features}}
