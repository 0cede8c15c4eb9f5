-- The reviews, with NaN as null. It is found as text, as Parquet statistics hide it.
SELECT * REPLACE (
    if(review_score::VARCHAR LIKE '%nan', NULL, review_score) AS review_score
)
FROM reviews
