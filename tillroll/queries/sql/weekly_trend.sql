SELECT date_trunc('week', order_date)::DATE AS week_start,
       isoyear(order_date)::INTEGER AS iso_year,
       order_week AS iso_week,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(revenue) FILTER (is_weekend = 1), 0) AS weekend_revenue,
       avg(review_score) AS avg_rating
FROM {{shared/reported_fact}}
GROUP BY week_start, iso_year, iso_week
