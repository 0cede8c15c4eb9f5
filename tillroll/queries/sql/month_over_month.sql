WITH fact AS {{shared/reported_fact}},
totals AS (
    SELECT month_start, {{shared/revenue_in_cents}} AS revenue
    FROM {{shared/months_of_fact}} LEFT JOIN fact USING (month_start)
    GROUP BY month_start
),
compared AS (
    SELECT *, lag(revenue, 1) OVER months AS last_month, lag(revenue, 12) OVER months AS last_year
    FROM totals
    WINDOW months AS (ORDER BY month_start)
)
SELECT month_start, revenue, (revenue - last_month)::DECIMAL(18, 2) AS revenue_change,
       100 * (revenue - last_month) / nullif(last_month, 0) AS mom_pct,
       100 * (revenue - last_year) / nullif(last_year, 0) AS yoy_pct
FROM compared
