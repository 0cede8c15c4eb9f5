WITH totals AS (
    SELECT product_id, count(*) AS item_rows, {{shared/revenue_in_cents}} AS revenue
    FROM (SELECT DISTINCT *, price + freight_value AS revenue FROM {{shared/item_rows}})
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT *, row_number() OVER best_first AS place,
       sum(revenue) OVER best_first::DECIMAL(18, 2) AS cumulative_revenue,
       100 * sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM totals
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
