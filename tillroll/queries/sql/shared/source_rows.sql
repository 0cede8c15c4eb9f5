-- Every row of the seven sources as text, with its key; a key with a null part is null.
SELECT 'order_items' AS source_name, order_item_id || ' ' || order_id AS row_key,
       to_json(t)::VARCHAR AS row_text
FROM {{shared/item_rows}} t
UNION ALL SELECT 'products', product_id, to_json(t) FROM {{shared/product_rows}} t
UNION ALL SELECT 'category_translation', product_category_name, to_json(t)
FROM category_translation t
UNION ALL SELECT 'shop_orders', order_id, to_json(t) FROM shop_orders t
UNION ALL SELECT 'shop_customers', customer_id, to_json(t) FROM shop_customers t
UNION ALL SELECT 'reviews', order_id, to_json(t) FROM {{shared/review_rows}} t
UNION ALL SELECT 'payments', order_id, to_json(t) FROM {{shared/payment_rows}} t
