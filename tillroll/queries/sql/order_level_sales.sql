WITH fact AS (FROM {{shared/reported_fact}} WHERE order_id IS NOT NULL),
marked AS (
    SELECT *,
           count(*) OVER (PARTITION BY order_id, category) AS category_rows,
           row_number() OVER (
               PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date,
                            price, freight_value
           ) = 1 AS is_line
    FROM fact
)
SELECT order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS purchased_at,
       first(category ORDER BY category_rows DESC, category) AS main_category,
       count(*) FILTER (is_line) AS quantity, count(DISTINCT product_id) AS products,
       coalesce(sum(revenue) FILTER (is_line), 0) AS revenue, avg(review_score) AS avg_rating
FROM marked
GROUP BY order_id
