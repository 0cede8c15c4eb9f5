SELECT * FROM {{shared/parsed_sales}} WHERE order_status = 'delivered'
