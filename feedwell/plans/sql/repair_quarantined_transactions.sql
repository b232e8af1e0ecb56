-- uses: read_transactions
WITH repairs AS (
    SELECT _id, transaction_id, total_amount AS raw_amount,
        regexp_replace(total_amount, '[$€ ]', '', 'g') AS bare,
        replace(bare, ',', if(contains(bare, '.'), '', '.')) AS repaired
    FROM read_transactions
    WHERE violations = 'total_amount'
)
SELECT _id, transaction_id, raw_amount, repaired::DOUBLE AS total_amount
FROM repairs
WHERE try_cast(regexp_extract(repaired, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
    >= 1
