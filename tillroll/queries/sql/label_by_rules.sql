WITH labelled (rule_set, label, number) AS (
    SELECT 'satisfaction', {{shared/satisfaction_label}}, review_score FROM {{shared/review_rows}}
    UNION ALL SELECT 'product_size', {{shared/product_size_label}}, product_weight_g
    FROM {{shared/product_rows}}
    UNION ALL SELECT 'installment_category', {{shared/installment_label}}, payment_installments
    FROM payments
)
SELECT rule_set, label, count(*) AS row_count, min(number) AS min_value, max(number) AS max_value
FROM labelled
GROUP BY rule_set, label
