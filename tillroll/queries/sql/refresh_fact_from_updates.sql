WITH shop_orders AS (SELECT * EXCLUDE (update_id, updated_at) FROM {{upsert_order_updates}})
FROM {{sales_fact}}
