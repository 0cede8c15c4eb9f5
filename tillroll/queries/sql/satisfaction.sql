SELECT order_id, review_score, {{shared/satisfaction_label}} AS satisfaction
FROM {{shared/review_rows}}
