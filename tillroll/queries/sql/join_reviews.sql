SELECT i.*, r.* EXCLUDE (order_id)
FROM {{semi_join_items}} i
LEFT JOIN {{project_columns}} r ON i.order_id IS NOT DISTINCT FROM r.order_id
