customer_id IS NOT NULL AND price IS NOT NULL AND order_purchase_timestamp IS NOT NULL
