SELECT i.*, p.* EXCLUDE (product_id, product_category_name)
FROM {{shared/item_rows}} i
JOIN {{selected_products}} p ON i.product_id IS NOT DISTINCT FROM p.product_id
