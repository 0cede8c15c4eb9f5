WITH states AS (
    SELECT customer_id, min(customer_state) AS customer_state FROM shop_customers GROUP BY 1
)
SELECT customer_state, count(*) AS order_rows,
       count(*) FILTER (delivery_category = 'Unknown') AS unknown_rows,
       count(*) FILTER (delivery_category = 'Fast') AS fast_rows,
       count(*) FILTER (delivery_category = 'Normal') AS normal_rows,
       count(*) FILTER (delivery_category = 'Slow') AS slow_rows,
       count(*) FILTER (delivery_category = 'Very Slow') AS very_slow_rows,
       avg(delivery_days) AS mean_days, quantile_cont(delivery_days, 0.5) AS median_days,
       quantile_cont(delivery_days, 0.9) AS p90_days
FROM {{shared/delivered_versions}} LEFT JOIN states USING (customer_id)
GROUP BY customer_state
