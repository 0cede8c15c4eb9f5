SELECT product_category_name_english AS category,
       list_position({{shared/beauty_categories}}, product_category_name_english) AS list_position,
       count(*) AS product_rows,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {{selected_products}}
GROUP BY product_category_name_english
