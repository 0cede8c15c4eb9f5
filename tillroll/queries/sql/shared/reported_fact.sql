-- The fact with the groupings that reports use.
SELECT *, product_category_name_english AS category,
       order_purchase_timestamp::DATE AS order_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS month_start
FROM {{sales_fact}}
