-- The sales rows within the price bounds, not yet filled.
WITH eligible AS {{drop_duplicates}} FROM {{shared/trimmed_eligible}}
