SELECT * FROM {{filter_delivered}} WHERE {{shared/has_critical_values}}
