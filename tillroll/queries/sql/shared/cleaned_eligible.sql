-- The rows of `eligible`, trimmed and filled.
SELECT * EXCLUDE (lower_bound, upper_bound) REPLACE (
    coalesce(review_score, median(review_score) OVER ()) AS review_score,
    coalesce(payment_value, price + freight_value) AS payment_value
)
FROM {{shared/trimmed_eligible}}
