WITH joined AS NOT MATERIALIZED {{shared/parsed_sales}},
delivered AS NOT MATERIALIZED (FROM joined WHERE order_status = 'delivered'),
complete AS (FROM delivered WHERE {{shared/has_critical_values}}),
eligible AS (SELECT DISTINCT * FROM complete),
kept AS {{shared/trimmed_eligible}},
steps (step, rule, rows_affected) AS (
    SELECT 0, 'initial_rows', count(*) FROM joined
    UNION ALL SELECT 1, 'not_delivered', (SELECT count(*) FROM joined) - count(*) FROM delivered
    UNION ALL SELECT 2, 'missing_critical', (SELECT count(*) FROM delivered) - count(*)
    FROM complete
    UNION ALL SELECT 3, 'duplicate', (SELECT count(*) FROM complete) - count(*) FROM eligible
    UNION ALL SELECT 4, 'price_outlier', (SELECT count(*) FROM eligible) - count(*) FROM kept
    UNION ALL SELECT 5, 'fill_review_score', count(*) - count(review_score) FROM kept
    UNION ALL SELECT 6, 'fill_payment_value', count(*) - count(payment_value) FROM kept
)
SELECT *,
       if(step = 4, (SELECT quantile_cont(price, 0.01) FROM eligible), NULL) AS lower_bound,
       if(step = 4, (SELECT quantile_cont(price, 0.99) FROM eligible), NULL) AS upper_bound,
       if(step = 5, (SELECT median(review_score) FROM kept), NULL) AS fill_value
FROM steps
WHERE step <= 4 OR rows_affected > 0
