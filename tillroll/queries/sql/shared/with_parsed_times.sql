-- The rows of `unparsed`, with both order times as timestamps; bad text gives null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND order_purchase_timestamp NOT LIKE '0000%'
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END
        AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND order_delivered_customer_date NOT LIKE '0000%'
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END
        AS order_delivered_customer_date
)
FROM unparsed
