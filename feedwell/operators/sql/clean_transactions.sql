-- uses: read_transactions
SELECT _id, transaction_id, customer_id, transaction_date, product_id, units::BIGINT AS quantity,
    total_amount::DOUBLE AS total_amount, payment_method, transaction_status
FROM read_transactions
WHERE violations = ''
