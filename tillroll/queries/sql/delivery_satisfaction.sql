WITH scores AS (
    SELECT order_id, avg(DISTINCT review_score) AS review_score
    FROM {{shared/review_rows}} GROUP BY 1
)
SELECT delivery_category, {{shared/satisfaction_label}} AS satisfaction, count(*) AS order_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY delivery_category) AS share_pct
FROM {{shared/delivered_versions}} LEFT JOIN scores USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY delivery_category, satisfaction
