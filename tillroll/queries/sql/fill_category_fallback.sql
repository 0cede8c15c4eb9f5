SELECT * REPLACE (
    coalesce(product_category_name_english, product_category_name) AS product_category_name_english
)
FROM {{join_translation}}
