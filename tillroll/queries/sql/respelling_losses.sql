WITH categories AS (
    SELECT product_id,
           if(bool_or(list_contains({{shared/beauty_categories}}, name)), NULL, min(name))
               AS category
    FROM (SELECT product_id, product_category_name_english AS name FROM {{fill_category_fallback}})
    WHERE list_contains({{shared/beauty_categories}}, lower(trim(name, ' ')))
    GROUP BY product_id
),
statuses AS (
    SELECT order_id, if(bool_or(order_status = 'delivered'), NULL, min(order_status)) AS spelling
    FROM shop_orders
    WHERE lower(trim(order_status, ' ')) = 'delivered'
    GROUP BY order_id
)
SELECT category, spelling AS order_status, count(*) AS item_rows,
       coalesce(sum(price + freight_value), 0) AS revenue
FROM (SELECT DISTINCT * FROM {{shared/item_rows}}) i
JOIN categories c ON i.product_id IS NOT DISTINCT FROM c.product_id
JOIN statuses s ON i.order_id IS NOT DISTINCT FROM s.order_id
WHERE category IS NOT NULL OR spelling IS NOT NULL
GROUP BY category, spelling
