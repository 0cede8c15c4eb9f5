SELECT order_id, order_item_id, review_score AS given_score,
       coalesce(review_score, median(review_score) OVER ()) AS review_score
FROM {{shared/trimmed_sales}}
