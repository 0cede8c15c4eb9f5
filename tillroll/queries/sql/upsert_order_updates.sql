WITH winners AS (
    SELECT * EXCLUDE (update_id, updated_at, received_at), update_id, updated_at
    FROM order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
FROM winners
UNION ALL BY NAME
FROM main.shop_orders ANTI JOIN winners USING (order_id)
