-- Every order row with its parsed times and their features.
WITH timed AS {{parse_timestamps}} FROM {{shared/with_time_features}}
