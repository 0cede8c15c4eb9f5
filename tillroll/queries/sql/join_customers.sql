SELECT o.*, c.* EXCLUDE (customer_id)
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
