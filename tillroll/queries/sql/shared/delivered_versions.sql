-- The distinct rows of delivered orders, with their time features.
WITH unparsed AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
timed AS {{shared/with_parsed_times}}
FROM {{shared/with_time_features}}
