SELECT 'summary_statistics' AS report, count(*) AS row_count FROM {{summary_statistics}}
UNION ALL SELECT 'category_summary', count(*) FROM {{category_summary}}
UNION ALL SELECT 'monthly_trend', count(*) FROM {{monthly_trend}}
