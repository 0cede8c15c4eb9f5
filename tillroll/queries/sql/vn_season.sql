SELECT order_id, order_purchase_timestamp, vn_season
FROM {{shared/order_features}}
