SELECT order_id, order_item_id, price, {{shared/price_segment_label}} AS price_segment
FROM {{shared/item_rows}}
