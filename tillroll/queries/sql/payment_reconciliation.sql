WITH bills AS (
    SELECT order_id,
           sum(coalesce(price, 0)::VARCHAR::DECIMAL(18, 2)
               + coalesce(freight_value, 0)::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS billed
    FROM (SELECT DISTINCT * FROM {{shared/item_rows}})
    GROUP BY order_id
),
receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2)
               AS paid
    FROM {{shared/payment_rows}}
    GROUP BY order_id
)
SELECT order_id, billed, paid, (paid - billed)::DECIMAL(18, 2) AS difference,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
            WHEN paid = billed THEN 'matched' WHEN paid > billed THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM bills FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL
