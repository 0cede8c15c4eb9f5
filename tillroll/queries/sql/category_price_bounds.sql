WITH categories AS (
    SELECT product_id, min(product_category_name) AS category FROM products GROUP BY 1
),
bounded AS (
    SELECT category, price,
           quantile_cont(price, [0.01, 0.5, 0.99]) OVER (PARTITION BY category) AS quantiles
    FROM (SELECT DISTINCT * FROM {{shared/item_rows}} WHERE price IS NOT NULL)
    LEFT JOIN categories USING (product_id)
)
-- The margin absorbs the rounding of an interpolation between two equal prices.
SELECT category, count(*) AS item_rows,
       quantiles[1] AS lower_bound, quantiles[2] AS median_price, quantiles[3] AS upper_bound,
       count(*) FILTER (price < quantiles[1] - 1e-9) AS rows_below,
       count(*) FILTER (price > quantiles[3] + 1e-9) AS rows_above
FROM bounded
GROUP BY category, quantiles
