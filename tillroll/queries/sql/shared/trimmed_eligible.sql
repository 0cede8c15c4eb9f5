-- The rows of `eligible` between its 1st and 99th price percentile, with those bounds.
SELECT *,
       quantile_cont(price, 0.01) OVER () AS lower_bound,
       quantile_cont(price, 0.99) OVER () AS upper_bound
FROM eligible
-- The margin absorbs the rounding of an interpolation between two equal prices.
QUALIFY price BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9
