WITH fact AS {{shared/reported_fact}}
SELECT (SELECT category FROM fact GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category,
       (SELECT price_segment FROM fact WHERE price > 0
        GROUP BY 1 ORDER BY count(*) DESC, min(price) LIMIT 1) AS top_price_segment
