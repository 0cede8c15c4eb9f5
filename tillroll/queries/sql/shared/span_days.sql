floor(epoch(max(order_purchase_timestamp) - min(order_purchase_timestamp)) / 86400)::INTEGER
