WITH eligible AS {{drop_duplicates}} FROM {{shared/cleaned_eligible}}
