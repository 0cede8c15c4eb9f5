SELECT coalesce(sum(revenue), 0) AS total_revenue, avg(revenue) AS avg_order_value,
       avg(review_score) AS avg_rating
FROM {{sales_fact}}
