-- uses: read_transactions
SELECT _id, customer_id, product_id, payment_method, units, total_amount::DOUBLE AS amount,
    total_amount::DECIMAL(18, 2) AS exact_amount, event_time, received_at
FROM read_transactions
WHERE violations = '' AND transaction_status = 'Completed' AND event_time IS NOT NULL
