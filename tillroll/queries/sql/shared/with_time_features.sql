-- The rows of `timed`, with everything that follows from their two order times.
WITH parts AS (
    SELECT *,
           year(order_purchase_timestamp)::INTEGER AS order_year,
           month(order_purchase_timestamp)::INTEGER AS order_month,
           day(order_purchase_timestamp)::INTEGER AS order_day,
           isodow(order_purchase_timestamp)::INTEGER - 1 AS order_dayofweek,
           week(order_purchase_timestamp)::INTEGER AS order_week,
           monthname(order_purchase_timestamp) AS month_name,
           quarter(order_purchase_timestamp)::INTEGER AS quarter,
           floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INTEGER
               AS delivery_days
    FROM timed
)
SELECT *,
       ['Summer', 'Fall', 'Winter', 'Spring'][order_month % 12 // 3 + 1] AS season,
       ['Q1-TetSeason', 'Q2-SummerPrep', 'Q3-MidYear', 'Q4-YearEnd'][order_month % 12 // 3 + 1]
           AS vn_season,
       (order_dayofweek >= 5)::INTEGER AS is_weekend,
       CASE WHEN delivery_days IS NULL THEN 'Unknown' WHEN delivery_days <= 7 THEN 'Fast'
            WHEN delivery_days <= 14 THEN 'Normal' WHEN delivery_days <= 21 THEN 'Slow'
            ELSE 'Very Slow' END AS delivery_category
FROM parts
