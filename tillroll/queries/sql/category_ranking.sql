WITH totals AS (
    SELECT month_start, category, {{shared/revenue_in_cents}} AS revenue
    FROM {{shared/reported_fact}}
    GROUP BY month_start, category
),
ranked AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY month_start ORDER BY revenue DESC)::INTEGER
               AS revenue_rank,
           100 * revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS share_pct
    FROM totals
)
SELECT ranked.*, earlier.revenue_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier
    ON earlier.category = ranked.category
    AND earlier.month_start + INTERVAL 1 MONTH = ranked.month_start
