CASE WHEN coalesce(payment_installments, 1) = 1 THEN 'Cash/Single'
     WHEN payment_installments <= 3 THEN 'Short-term'
     WHEN payment_installments <= 6 THEN 'Medium-term' ELSE 'Long-term' END
