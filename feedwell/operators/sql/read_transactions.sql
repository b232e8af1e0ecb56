SELECT *,
    try_cast(regexp_extract(quantity, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        AS units,
    try_cast(regexp_extract(total_amount, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        AS whole_amount,
    CASE WHEN regexp_full_match(transaction_date,
        '(19[7-9]\d|20\d\d)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS event_time,
    concat_ws(',',
        if(customer_id IS NULL, 'customer_id', NULL),
        if(payment_method IS NULL, 'payment_method', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(units >= 1, NULL, 'quantity'),
        if(whole_amount >= 1, NULL, 'total_amount'),
        if(transaction_date IS NULL, 'transaction_date', NULL),
        if(transaction_id IS NULL, 'transaction_id', NULL),
        if(transaction_status IS NULL, 'transaction_status', NULL)) AS violations
FROM transactions_raw
