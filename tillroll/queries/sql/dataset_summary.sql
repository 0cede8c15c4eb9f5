WITH selected AS (SELECT count(*) AS items FROM {{semi_join_items}})
SELECT (SELECT items FROM selected) AS initial_rows,
       count(*) AS row_count,
       43 AS column_count,
       {{shared/span_days}} AS span_days,
       100 * count(*) / (SELECT nullif(items, 0) FROM selected) AS retention_pct,
       coalesce(sum(revenue), 0) AS total_revenue,
       avg(revenue) AS avg_order_value
FROM {{sales_fact}}
