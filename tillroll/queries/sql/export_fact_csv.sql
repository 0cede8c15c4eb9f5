SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(product_id, '') AS product_id,
    nullif(seller_id, '') AS seller_id,
    nullif(shipping_limit_date, '') AS shipping_limit_date,
    nullif(customer_id, '') AS customer_id,
    nullif(customer_city, '') AS customer_city,
    nullif(customer_state, '') AS customer_state,
    nullif(customer_zip_code_prefix, '') AS customer_zip_code_prefix,
    nullif(review_comment_message, '') AS review_comment_message,
    nullif(payment_type, '') AS payment_type
)
FROM {{sales_fact}}
