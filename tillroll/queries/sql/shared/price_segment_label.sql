CASE WHEN price > 500 THEN 'Luxury' WHEN price > 150 THEN 'Premium'
     WHEN price > 50 THEN 'Mid-range' WHEN price > 0 THEN 'Budget' END
