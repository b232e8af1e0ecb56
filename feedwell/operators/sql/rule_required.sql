SELECT _id, customer_id, customer_id IS NOT NULL AS passes FROM transactions_raw
