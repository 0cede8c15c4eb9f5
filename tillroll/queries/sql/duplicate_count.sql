SELECT count(*) AS row_count, count(*) - count(DISTINCT complete) AS duplicate_rows
FROM {{drop_missing_critical}} complete
