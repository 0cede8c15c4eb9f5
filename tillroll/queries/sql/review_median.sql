SELECT count(review_score) AS scores, median(review_score) AS median_score
FROM {{shared/trimmed_sales}}
