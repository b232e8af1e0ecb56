-- uses: read_transactions
WITH sales AS (
    SELECT *, received_at >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AS is_later
    FROM read_transactions
    WHERE violations = '' AND event_time IS NOT NULL
), customers AS (
    SELECT row_number() OVER (ORDER BY min(is_later), customer_id) AS customer_key, customer_id,
        min(event_time) AS customer_since
    FROM sales GROUP BY customer_id
), products AS (
    SELECT row_number() OVER (ORDER BY min(is_later), product_id) AS product_key, product_id,
        min(event_time) AS product_since
    FROM sales GROUP BY product_id
)
SELECT transaction_id, _id, event_time::DATE AS day, transaction_status, units::BIGINT AS quantity,
    regexp_extract(total_amount, '[0-9.]+')::DOUBLE AS total_amount, customers.*, products.*
FROM sales JOIN customers USING (customer_id) JOIN products USING (product_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, _id DESC) = 1
