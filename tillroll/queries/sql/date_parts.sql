SELECT order_id, order_purchase_timestamp, order_year, order_month, order_day
FROM {{shared/order_features}}
