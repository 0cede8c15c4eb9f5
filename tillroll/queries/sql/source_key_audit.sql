WITH keys AS (
    SELECT source_name, row_key, count(*) AS total, count(DISTINCT row_text) AS versions
    FROM {{shared/source_rows}}
    GROUP BY source_name, row_key
)
SELECT source_name,
       sum(total)::BIGINT AS row_count,
       sum(total - versions)::BIGINT AS duplicate_rows,
       sum(if(row_key IS NULL, total, 0))::BIGINT AS null_key_rows,
       count(row_key) FILTER (total > 1) AS repeated_keys,
       count(row_key) FILTER (versions > 1) AS conflicting_keys,
       max(if(row_key IS NULL, 0, total)) AS max_rows_per_key
FROM keys
GROUP BY source_name
