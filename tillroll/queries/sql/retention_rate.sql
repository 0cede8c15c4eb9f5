SELECT initial_rows, row_count AS final_rows, retention_pct FROM {{dataset_summary}}
