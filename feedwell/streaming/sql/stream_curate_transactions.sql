-- uses: decode_messages
SELECT partition_no, msg_offset, transaction_id, customer_id, transaction_date, product_id,
    units::BIGINT AS quantity, total_amount::DOUBLE AS total_amount, payment_method,
    transaction_status, '1.5.4' AS version
FROM (
    SELECT *,
        try_cast(regexp_extract(quantity,
            '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT) AS units,
        try_cast(regexp_extract(total_amount,
            '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT) AS whole_amount
    FROM decode_messages
)
WHERE units >= 1 AND whole_amount >= 1 AND (transaction_id || customer_id || transaction_date
    || product_id || payment_method || transaction_status) IS NOT NULL
