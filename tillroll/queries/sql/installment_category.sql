SELECT order_id, payment_installments, {{shared/installment_label}} AS installment_category
FROM payments
