WITH times (source_name, column_name, given) AS (
    SELECT 'order_items', 'shipping_limit_date', shipping_limit_date FROM order_items
    UNION ALL SELECT 'reviews', 'review_creation_date', review_creation_date FROM reviews
    UNION ALL SELECT 'shop_orders', name, given
    FROM shop_orders UNPIVOT INCLUDE NULLS (
        given FOR name IN (order_purchase_timestamp, order_delivered_customer_date)
    )
)
SELECT source_name, column_name,
       regexp_replace(regexp_replace(given, '\pL+', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS row_count, min(given) AS example
FROM times
WHERE shape != '9999-99-99 99:99:99' OR given LIKE '0000%'
   OR try_strptime(given, '%Y-%m-%d %H:%M:%S') IS NULL
GROUP BY source_name, column_name, shape
