-- uses: read_transactions
SELECT transaction_id, _id, customer_id, transaction_status, total_amount::DOUBLE AS total_amount,
    received_at, count(*) OVER (PARTITION BY transaction_id) AS updates
FROM read_transactions
WHERE violations = ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, _id DESC) = 1
