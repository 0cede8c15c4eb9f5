SELECT column_name, min(number) AS min_value, max(number) AS max_value
FROM {{sales_fact}} UNPIVOT INCLUDE NULLS (number FOR column_name IN (price, review_score))
GROUP BY column_name
