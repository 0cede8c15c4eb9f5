WITH links (from_table, to_table, link_key, is_found) AS (
    SELECT 'order_items', 'shop_orders', order_id,
           order_id IN (SELECT order_id FROM shop_orders)
    FROM order_items
    UNION ALL
    SELECT 'reviews', 'shop_orders', order_id,
           order_id IN (SELECT order_id FROM shop_orders)
    FROM reviews
    UNION ALL
    SELECT 'payments', 'shop_orders', order_id,
           order_id IN (SELECT order_id FROM shop_orders)
    FROM payments
    UNION ALL
    SELECT 'shop_orders', 'order_items', order_id,
           order_id IN (SELECT order_id FROM order_items)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'reviews', order_id,
           order_id IN (SELECT order_id FROM reviews)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'payments', order_id,
           order_id IN (SELECT order_id FROM payments)
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'products', product_id,
           product_id IN (SELECT product_id FROM products)
    FROM order_items
    UNION ALL
    SELECT 'shop_orders', 'shop_customers', customer_id,
           customer_id IN (SELECT customer_id FROM shop_customers)
    FROM shop_orders
    UNION ALL
    SELECT 'products', 'category_translation', product_category_name,
           product_category_name IN (SELECT product_category_name FROM category_translation)
    FROM products
)
SELECT from_table, to_table, count(*) AS row_count, count(*) - count(link_key) AS null_key_rows,
       count(link_key) FILTER (is_found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT link_key) FILTER (is_found IS NOT TRUE) AS orphan_keys
FROM links
GROUP BY from_table, to_table
