SELECT * EXCLUDE (revenue), round_even(price * 23000, 0) AS price_vnd,
       round_even(revenue * 23000, 0) AS revenue_vnd
FROM {{revenue}}
