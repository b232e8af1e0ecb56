-- uses: read_transactions, read_ads, read_posts
SELECT 'transactions' AS feed, _id, received_at, violations FROM read_transactions
UNION ALL SELECT 'ad_campaign', _id, received_at, violations FROM read_ads
UNION ALL SELECT 'social_data', _id, received_at, violations FROM read_posts
UNION ALL SELECT 'logs', _id, received_at, '' FROM logs_raw
