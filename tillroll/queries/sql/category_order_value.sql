WITH order_values AS (
    SELECT category, coalesce(sum(revenue), 0) AS amount
    FROM {{shared/reported_fact}}
    WHERE order_id IS NOT NULL
    GROUP BY category, order_id
)
SELECT category, count(*) AS orders, sum(amount) AS total_revenue, avg(amount) AS avg_order_value,
       median(amount) AS median_order_value
FROM order_values
GROUP BY category
