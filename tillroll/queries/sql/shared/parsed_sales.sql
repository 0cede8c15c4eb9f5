-- The joined rows with their times parsed.
WITH unparsed AS {{sales_joined}} FROM {{shared/with_parsed_times}}
