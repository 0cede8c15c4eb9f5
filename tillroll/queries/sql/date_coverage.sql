SELECT min(order_date) AS first_date, max(order_date) AS last_date, {{shared/span_days}}
           AS span_days
FROM {{shared/reported_fact}}
