SELECT column_name, count(*) - count(number) AS missing,
       100 * (count(*) - count(number)) / count(*) AS missing_pct
FROM (SELECT price, revenue, review_score, delivery_days FROM {{sales_fact}})
UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
