SELECT grouping(category, order_year, customer_state, price_segment)::INTEGER AS rolled_up,
       category, order_year, customer_state, price_segment, count(*) AS row_count,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(revenue), 0) AS revenue, avg(review_score) AS avg_rating
FROM {{shared/reported_fact}}
GROUP BY CUBE (category, order_year, customer_state, price_segment)
HAVING count(*) > 0
