SELECT p.*, t.product_category_name_english
FROM {{shared/product_rows}} p
LEFT JOIN category_translation t
    ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
