SELECT product_id, product_weight_g, {{shared/product_size_label}} AS product_size
FROM {{shared/product_rows}}
