SELECT order_id, review_score, review_comment_message FROM {{shared/review_rows}}
