WITH fact AS {{shared/reported_fact}},
span AS (SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM fact),
grid AS (
    SELECT category, unnest((FROM span))::DATE AS order_date
    FROM (SELECT DISTINCT category FROM fact)
),
series AS (
    SELECT category, order_date, {{shared/revenue_in_cents}} AS revenue
    FROM grid LEFT JOIN fact USING (category, order_date)
    GROUP BY category, order_date
)
SELECT *,
       sum(revenue) OVER (history ROWS 6 PRECEDING)::DECIMAL(18, 2) AS revenue_7d,
       sum(revenue) OVER (history ROWS 27 PRECEDING)::DECIMAL(18, 2) AS revenue_28d,
       sum(revenue) OVER this_year::DECIMAL(18, 2) AS revenue_ytd
FROM series
WINDOW history AS (PARTITION BY category ORDER BY order_date),
       this_year AS (PARTITION BY category, year(order_date) ORDER BY order_date)
