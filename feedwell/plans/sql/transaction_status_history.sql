-- uses: read_transactions
WITH starts AS (
    SELECT *
    FROM read_transactions
    WHERE violations = ''
    QUALIFY transaction_status IS DISTINCT FROM
        lag(transaction_status) OVER (PARTITION BY transaction_id ORDER BY received_at, _id)
)
SELECT transaction_id, (row_number() OVER history)::INT AS period_no, transaction_status,
    received_at AS valid_from, lead(received_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY transaction_id ORDER BY received_at, _id)
