-- The order items, with NaN as null. It is found as text, as Parquet statistics hide it.
SELECT * REPLACE (
    if(price::VARCHAR LIKE '%nan', NULL, price) AS price,
    if(freight_value::VARCHAR LIKE '%nan', NULL, freight_value) AS freight_value
)
FROM order_items
