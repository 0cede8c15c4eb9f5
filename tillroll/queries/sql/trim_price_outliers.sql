WITH eligible AS (SELECT DISTINCT * FROM {{shared/item_rows}} WHERE price IS NOT NULL)
FROM {{shared/trimmed_eligible}}
