WITH eligible AS {{drop_duplicates}},
choices AS (
    SELECT unnest([0, 0.001, 0.005, 0.01, 0.025, 0.05])::DOUBLE AS tail_share,
           unnest(quantile_cont(price, [0, 0.001, 0.005, 0.01, 0.025, 0.05])) AS lower_bound,
           unnest(quantile_cont(price, [1, 0.999, 0.995, 0.99, 0.975, 0.95])) AS upper_bound
    FROM eligible
)
SELECT tail_share, lower_bound, upper_bound, count(price) AS kept_rows,
       coalesce(sum(price + freight_value), 0) AS kept_revenue,
       100 * kept_revenue / (SELECT nullif(sum(price + freight_value), 0) FROM eligible)
           AS kept_revenue_pct
-- The margin absorbs the rounding of an interpolation between two equal prices.
FROM choices LEFT JOIN eligible ON price BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9
GROUP BY tail_share, lower_bound, upper_bound
