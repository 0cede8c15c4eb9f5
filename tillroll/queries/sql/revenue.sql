SELECT order_id, order_item_id, freight_value, price, price + freight_value AS revenue
FROM {{shared/item_rows}}
