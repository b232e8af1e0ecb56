-- uses: message_verdicts, feed_names
WITH repairs AS (
    SELECT feed, regexp_replace(total_amount, '[$€ ]', '', 'g') AS bare,
        list_transform([quantity, replace(bare, ',', if(contains(bare, '.'), '', '.'))], lambda n:
            try_cast(regexp_extract(n, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        ) AS amounts,
        is_clean OR amounts[1] >= 1 AND amounts[2] >= 1 AND (transaction_id || customer_id
            || transaction_date || product_id || payment_method || transaction_status) IS NOT NULL
            AS is_staged
    FROM message_verdicts
)
SELECT feed, count(repairs.feed) AS raw_rows, count(*) FILTER (is_staged) AS staged_rows,
    raw_rows - staged_rows AS quarantined_rows, if(staged_rows > 0, '1.5.4', NULL) AS version,
    1::BIGINT AS kpi_rows, staged_rows / greatest(raw_rows, 1) AS kpi_value
FROM feed_names LEFT JOIN repairs USING (feed)
GROUP BY feed
