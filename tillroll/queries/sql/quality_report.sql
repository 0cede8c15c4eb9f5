SELECT count(*) - count(price) AS price_missing,
       100 * price_missing / nullif(count(*), 0) AS price_missing_pct,
       count(*) - count(revenue) AS revenue_missing,
       100 * revenue_missing / nullif(count(*), 0) AS revenue_missing_pct,
       count(*) - count(review_score) AS review_score_missing,
       100 * review_score_missing / nullif(count(*), 0) AS review_score_missing_pct,
       count(*) - count(delivery_days) AS delivery_days_missing,
       100 * delivery_days_missing / nullif(count(*), 0) AS delivery_days_missing_pct,
       min(price) AS min_price, max(price) AS max_price,
       min(review_score) AS min_score, max(review_score) AS max_score,
       min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       count(DISTINCT order_id) AS orders
FROM {{shared/reported_fact}}
