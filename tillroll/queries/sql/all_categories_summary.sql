WITH chosen AS (FROM {{fill_category_fallback}} WHERE product_category_name_english IS NOT NULL),
unparsed AS {{shared/joined_for_chosen}},
eligible AS (
    SELECT DISTINCT * FROM {{shared/with_parsed_times}}
    WHERE order_status = 'delivered' AND {{shared/has_critical_values}}
)
SELECT product_category_name_english AS category, count(order_id) AS order_count,
       coalesce(sum(price + freight_value), 0) AS total_revenue, avg(review_score) AS avg_rating
FROM {{shared/cleaned_eligible}}
GROUP BY category
