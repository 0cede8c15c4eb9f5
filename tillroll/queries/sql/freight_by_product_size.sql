WITH weights AS (
    SELECT product_id, max(product_weight_g) AS product_weight_g
    FROM {{shared/product_rows}} GROUP BY 1
)
SELECT {{shared/product_size_label}} AS product_size, {{shared/price_segment_label}}
           AS price_segment,
       count(*) AS item_rows, count(*) FILTER (freight_value = 0) AS free_rows,
       avg(freight_value) AS avg_freight, 100 * sum(freight_value) / sum(price) AS freight_pct
FROM (SELECT DISTINCT * FROM {{shared/item_rows}} WHERE price > 0 AND freight_value IS NOT NULL)
LEFT JOIN weights USING (product_id)
GROUP BY product_size, price_segment
