SELECT DISTINCT * FROM {{drop_missing_critical}}
