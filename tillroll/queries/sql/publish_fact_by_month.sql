SELECT order_year, order_month, count(*) AS row_count, count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0) AS revenue, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM {{sales_fact}}
GROUP BY order_year, order_month
