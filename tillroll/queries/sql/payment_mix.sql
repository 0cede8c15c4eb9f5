SELECT payment_type, {{shared/installment_label}} AS installment_category, count(*) AS orders,
       sum(payment_value) AS total_paid, avg(payment_value) AS avg_paid,
       100 * total_paid / nullif(sum(total_paid) OVER (), 0) AS paid_share_pct
FROM {{payment_rollup}}
GROUP BY payment_type, installment_category
