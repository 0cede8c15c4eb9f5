WITH cities AS (
    SELECT upper(trim(customer_state, ' ')) AS state, lower(trim(customer_city, ' ')) AS city,
           {{shared/revenue_in_cents}} AS revenue, count(DISTINCT customer_id) AS customers
    FROM {{sales_fact}}
    WHERE state != '' AND city != ''
    GROUP BY state, city
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY revenue DESC, city)::INTEGER AS place,
       city, revenue, customers,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY state), 0) AS state_share_pct
FROM cities
QUALIFY place <= 5
