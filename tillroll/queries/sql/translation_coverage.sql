SELECT count(*) AS product_rows,
       count(*) - count(product_category_name_english) AS missing_translations,
       count(DISTINCT coalesce(product_category_name_english, product_category_name)) AS categories
FROM {{join_translation}}
