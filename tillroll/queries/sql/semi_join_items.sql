SELECT * FROM {{shared/item_rows}} i
SEMI JOIN {{selected_products}} p ON i.product_id IS NOT DISTINCT FROM p.product_id
