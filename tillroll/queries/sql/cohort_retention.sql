WITH dated AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {{shared/reported_fact}}
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct, coalesce(sum(revenue), 0) AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
