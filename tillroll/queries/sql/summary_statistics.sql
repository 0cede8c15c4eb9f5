SELECT * FROM {{format_metrics}} UNPIVOT INCLUDE NULLS ("Value" FOR "Metric" IN (COLUMNS(*)))
