-- Every month from the first to the last in `fact`.
SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
FROM fact
