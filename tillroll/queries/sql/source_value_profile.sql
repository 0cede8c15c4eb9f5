WITH measures (source_name, column_name, number) AS (
    SELECT 'order_items', name, number
    FROM {{shared/item_rows}} UNPIVOT INCLUDE NULLS (number FOR name IN (price, freight_value))
    UNION ALL SELECT 'products', name, number
    FROM {{shared/product_rows}} UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS('_(g|cm)$')))
    UNION ALL SELECT 'reviews', 'review_score', review_score FROM {{shared/review_rows}}
    UNION ALL SELECT 'payments', name, number
    FROM {{shared/payment_rows}}
    UNPIVOT INCLUDE NULLS (number FOR name IN (payment_installments, payment_value))
)
SELECT source_name, column_name, count(*) AS row_count, count(*) - count(number) AS missing,
       100 * missing / count(*) AS missing_pct, count(*) FILTER (number <= 0) AS not_positive,
       min(number) AS min_value, max(number) AS max_value
FROM measures
GROUP BY source_name, column_name
