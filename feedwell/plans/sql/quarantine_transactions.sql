-- uses: read_transactions
SELECT _id, transaction_id, customer_id, transaction_date, product_id, quantity, total_amount,
    payment_method, transaction_status, violations
FROM read_transactions
WHERE violations <> ''
