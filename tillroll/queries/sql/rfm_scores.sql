WITH buyers AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS frequency, {{shared/revenue_in_cents}} AS monetary
    FROM {{shared/reported_fact}}
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
