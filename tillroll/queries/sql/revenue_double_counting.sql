WITH lines AS (
    SELECT category, count(*) AS repeats, any_value(revenue) AS revenue
    FROM {{shared/reported_fact}}
    GROUP BY category, order_id, order_item_id, product_id, seller_id, shipping_limit_date,
             price, freight_value
)
SELECT category, sum(repeats)::BIGINT AS fact_rows, count(*) AS item_lines,
       count(*) FILTER (repeats > 1) AS multiplied_lines,
       coalesce(sum(revenue * repeats), 0) AS reported_revenue,
       coalesce(sum(revenue), 0) AS line_revenue
FROM lines
GROUP BY category
