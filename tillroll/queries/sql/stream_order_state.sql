SELECT order_id, count(*) OVER history AS updates, update_id, updated_at, order_status,
       min(updated_at) FILTER (order_status = 'delivered') OVER history AS first_delivered_at,
       first_delivered_at IS NOT NULL AND order_status IS DISTINCT FROM 'delivered' AS reversed
FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
WINDOW history AS (PARTITION BY order_id)
QUALIFY row_number() OVER (history ORDER BY updated_at DESC, update_id DESC) = 1
