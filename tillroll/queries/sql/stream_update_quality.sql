WITH unparsed AS (SELECT DISTINCT * FROM order_updates)
SELECT updated_at::DATE AS update_date, count(*) AS updates,
       count(*) FILTER (received_at > updated_at + INTERVAL 24 HOUR) AS late_updates,
       count(*) FILTER (order_status = 'delivered') AS delivered_updates,
       count(*) FILTER (customer_id IS NULL OR order_purchase_timestamp IS NULL)
           AS missing_critical,
       count(*) FILTER (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
           AS undated_deliveries
FROM {{shared/with_parsed_times}}
GROUP BY update_date
