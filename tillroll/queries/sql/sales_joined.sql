WITH chosen AS {{selected_products}} FROM {{shared/joined_for_chosen}}
