WITH unparsed AS (FROM shop_orders) FROM {{shared/with_parsed_times}}
