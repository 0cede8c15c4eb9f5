SELECT order_id, order_purchase_timestamp AS purchased_at,
       order_delivered_customer_date AS delivered_at, order_purchase_timestamp::DATE AS order_date,
       order_year, quarter, month_name, order_week, order_dayofweek, is_weekend, season,
       delivery_days, delivery_category
FROM {{shared/order_features}}
