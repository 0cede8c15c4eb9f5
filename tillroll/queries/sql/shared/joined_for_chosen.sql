-- The items of the products in `chosen`, with all their partners.
SELECT i.*, p.* EXCLUDE (product_id, product_category_name), o.* EXCLUDE (order_id),
       c.* EXCLUDE (customer_id), r.* EXCLUDE (order_id), paid.* EXCLUDE (order_id)
FROM {{shared/item_rows}} i
JOIN chosen p ON i.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN shop_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN shop_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN {{project_columns}} r ON i.order_id IS NOT DISTINCT FROM r.order_id
LEFT JOIN {{payment_rollup}} paid ON i.order_id = paid.order_id
