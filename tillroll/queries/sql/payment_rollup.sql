SELECT * EXCLUDE (payment_rows) FROM {{stream_payment_rollup}}
