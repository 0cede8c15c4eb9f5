FROM {{drop_duplicates}}
