SELECT column_name, count(number) AS value_count, avg(number) AS mean_value,
       median(number) AS median_value, stddev_samp(number) AS std_value,
       min(number) AS min_value, max(number) AS max_value
FROM {{sales_fact}}
UNPIVOT INCLUDE NULLS (number FOR column_name IN (
    price, freight_value, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    review_score, payment_value, payment_installments, revenue, price_vnd, revenue_vnd,
    delivery_days
))
GROUP BY column_name
