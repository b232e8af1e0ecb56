-- uses: screened_messages
SELECT *,
    CASE WHEN list_has_all(top_keys, ['ad_id', 'campaign_id']) THEN 'ad_campaign'
        WHEN list_has_all(top_keys, ['transaction_id', 'customer_id']) THEN 'transactions'
        WHEN list_contains(top_keys, 'log') THEN 'logs'
        ELSE 'social_data' END AS feed
FROM screened_messages
WHERE reason IS NULL
