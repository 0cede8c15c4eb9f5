SELECT product_id, product_category_name, product_category_name_english,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM {{fill_category_fallback}}
WHERE list_contains({{shared/beauty_categories}}, product_category_name_english)
