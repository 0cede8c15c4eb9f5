WITH complete AS {{drop_missing_critical}},
eligible AS (SELECT DISTINCT * FROM complete),
kept AS (SELECT * EXCLUDE (lower_bound, upper_bound) FROM {{shared/trimmed_eligible}})
SELECT *, 'not_delivered' AS rule
FROM {{shared/parsed_sales}} WHERE order_status IS DISTINCT FROM 'delivered'
UNION ALL SELECT *, 'missing_critical'
FROM {{filter_delivered}} WHERE NOT {{shared/has_critical_values}}
UNION ALL SELECT *, 'duplicate' FROM (FROM complete EXCEPT ALL FROM eligible)
UNION ALL SELECT *, 'price_outlier' FROM (FROM eligible EXCEPT FROM kept)
