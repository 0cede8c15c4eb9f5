WITH modes AS {{global_modes}}
SELECT format('{:,}', count(DISTINCT order_id)) AS "Total Orders",
       format('{:,}', count(DISTINCT customer_id)) AS "Unique Customers",
       format('{:,}', count(DISTINCT product_id)) AS "Unique Products",
       min(order_date) || ' to ' || max(order_date) AS "Date Range",
       format('${:,.2f}', coalesce(sum(revenue), 0)) AS "Total Revenue",
       format('${:.2f}', avg(revenue)) AS "Average Order Value",
       format('{:.2f}/5.0', avg(review_score)) AS "Average Review Score",
       (SELECT top_category FROM modes) AS "Most Popular Category",
       (SELECT top_price_segment FROM modes) AS "Most Common Price Segment",
       format('{:.1f}%', 100 * count(*) / (SELECT nullif(count(*), 0) FROM {{semi_join_items}}))
           AS "Data Retention Rate"
FROM {{shared/reported_fact}}
