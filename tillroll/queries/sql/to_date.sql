SELECT order_id, order_purchase_timestamp, order_purchase_timestamp::DATE AS order_date
FROM {{parse_timestamps}}
