SELECT * FROM {{semi_join_items}} LEFT JOIN {{payment_rollup}} USING (order_id)
