WITH totals AS (
    SELECT category, product_id, {{shared/revenue_in_cents}} AS revenue,
           count(DISTINCT order_id) AS orders, avg(review_score) AS avg_rating
    FROM {{shared/reported_fact}}
    WHERE product_id IS NOT NULL
    GROUP BY category, product_id
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INTEGER
           AS place,
       * EXCLUDE (category)
FROM totals
QUALIFY place <= 10
