-- uses: hits, read_transactions
SELECT hits._id AS log_id, sale._id AS record_id, hits.customer_id,
    hits.event_time AS checkout_time, transaction_id,
    date_diff('second', hits.event_time, sale.event_time) AS delay_seconds
FROM hits
LEFT JOIN (SELECT * FROM read_transactions WHERE violations = '') AS sale
    ON sale.customer_id = hits.customer_id
    AND sale.event_time BETWEEN hits.event_time AND hits.event_time + INTERVAL 600 SECOND
WHERE hits.customer_id IS NOT NULL AND method = 'POST' AND path = '/checkout'
    AND status BETWEEN 200 AND 299
