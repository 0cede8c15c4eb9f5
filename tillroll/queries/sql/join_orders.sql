SELECT i.*, o.* EXCLUDE (order_id)
FROM {{semi_join_items}} i LEFT JOIN shop_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
