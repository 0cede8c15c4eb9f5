SELECT category, count(order_id) AS order_count, coalesce(sum(revenue), 0) AS total_revenue,
       avg(review_score) AS avg_rating
FROM {{shared/reported_fact}}
GROUP BY category
ORDER BY total_revenue DESC, category
