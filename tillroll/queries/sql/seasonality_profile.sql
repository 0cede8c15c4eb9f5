WITH fact AS {{shared/reported_fact}},
grid AS (
    SELECT category, unnest((SELECT list(month_start) FROM {{shared/months_of_fact}}))
               AS month_start
    FROM (SELECT DISTINCT category FROM fact)
),
series AS (
    SELECT category, month_start, coalesce(sum(revenue), 0) AS amount,
           avg(amount) OVER (PARTITION BY category) AS usual
    FROM grid LEFT JOIN fact USING (category, month_start)
    GROUP BY category, month_start
)
SELECT category, month(month_start)::INTEGER AS "month", count(*)::INTEGER AS months_seen,
       avg(amount) AS mean_revenue, avg(amount) / nullif(any_value(usual), 0) AS seasonal_index
FROM series
GROUP BY category, "month"
