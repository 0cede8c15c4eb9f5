WITH dated_reviews AS (
    SELECT order_id, review_score,
    CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND review_creation_date NOT LIKE '0000%'
         THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS reviewed_at
    FROM {{shared/review_rows}}
)
SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS purchased_at, reviewed_at,
       review_score
FROM {{parse_timestamps}} JOIN dated_reviews USING (order_id)
WHERE order_status = 'delivered'
  AND reviewed_at BETWEEN purchased_at AND purchased_at + INTERVAL 60 DAY
