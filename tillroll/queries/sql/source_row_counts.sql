SELECT source_name, count(*) AS row_count FROM {{shared/source_rows}} GROUP BY source_name
