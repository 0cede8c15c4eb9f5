SELECT order_year AS "year", order_month AS "month", count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0) AS revenue, avg(review_score) AS avg_rating
FROM {{sales_fact}}
GROUP BY order_year, order_month
ORDER BY order_year, order_month
