-- uses: raw_cells
WITH declared AS (
    SELECT 'transactions' AS feed, unnest(['transaction_id', 'customer_id', 'transaction_date',
        'product_id', 'quantity', 'total_amount', 'payment_method', 'transaction_status']) AS field
    UNION ALL
    SELECT 'ad_campaign', unnest(['ad_id', 'campaign_id', 'timestamp', 'impressions', 'clicks',
        'conversions', 'spend', 'currency'])
    UNION ALL
    SELECT 'social_data', unnest(['post_id', 'user_id', 'timestamp', 'text', 'reactions.likes',
        'reactions.shares', 'reactions.comments'])
    UNION ALL
    SELECT 'logs', 'log'
)
SELECT feed, field, count(_id) AS total_rows, count(_id) - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (regexp_full_match(value,
        '(?i)[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)[[:space:]]*'
    )) AS number_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM declared LEFT JOIN raw_cells USING (feed, field)
GROUP BY feed, field
