SELECT _id, total_amount, coalesce(regexp_full_match(total_amount,
    '(?i)[[:space:]]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)[[:space:]]*'
), false) AS passes
FROM transactions_raw
