WITH timed AS {{sales_cleaned}}
SELECT * EXCLUDE (order_year, order_month, order_day, order_dayofweek, order_week, month_name,
                  quarter, season, vn_season, delivery_days, delivery_category, is_weekend),
       price + freight_value AS revenue,
       order_year, order_month, order_day, order_dayofweek, order_week, month_name, quarter,
       season, vn_season,
       {{shared/price_segment_label}} AS price_segment,
       round_even(price * 23000, 0) AS price_vnd,
       round_even((price + freight_value) * 23000, 0) AS revenue_vnd,
       delivery_days, delivery_category,
       {{shared/satisfaction_label}} AS satisfaction,
       {{shared/product_size_label}} AS product_size,
       is_weekend,
       {{shared/installment_label}} AS installment_category
FROM {{shared/with_time_features}}
