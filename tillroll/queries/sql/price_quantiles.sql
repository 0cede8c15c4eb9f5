WITH eligible AS {{drop_duplicates}},
kept AS {{shared/trimmed_eligible}}
SELECT (SELECT count(*) FROM kept) AS kept_rows,
       quantile_cont(price, 0.01) AS lower_bound,
       quantile_cont(price, 0.99) AS upper_bound
FROM eligible
