WITH purchases AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchased_at
    FROM {{parse_timestamps}}
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY order_id
)
SELECT year(purchased_at)::INTEGER AS "year", month(purchased_at)::INTEGER AS "month",
       count(*) AS item_rows, count(DISTINCT order_id) AS orders,
       coalesce(sum(price + freight_value), 0) AS revenue
FROM (SELECT DISTINCT * FROM {{shared/item_rows}}) JOIN purchases USING (order_id)
GROUP BY "year", "month"
