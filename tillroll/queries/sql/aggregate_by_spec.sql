WITH counted AS (
    SELECT *, count(product_id) OVER (PARTITION BY seller_id, product_id) AS units
    FROM {{shared/item_rows}}
    WHERE seller_id IS NOT NULL
)
SELECT seller_id, count(order_id) AS item_rows, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0) AS total_price, max(price) AS max_price,
       avg(freight_value) AS avg_freight,
       coalesce(first(product_id ORDER BY units DESC, product_id), 'unknown') AS top_product
FROM counted
GROUP BY seller_id
