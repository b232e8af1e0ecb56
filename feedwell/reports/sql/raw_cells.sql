SELECT 'transactions' AS feed, *
FROM transactions_raw UNPIVOT INCLUDE NULLS (value FOR field IN (transaction_id, customer_id,
    transaction_date, product_id, quantity, total_amount, payment_method, transaction_status))
UNION ALL
SELECT 'ad_campaign', *
FROM ad_campaign_raw UNPIVOT INCLUDE NULLS (value FOR field IN (ad_id, campaign_id, "timestamp",
    impressions, clicks, conversions, spend, currency))
UNION ALL
SELECT 'social_data', *
FROM (
    SELECT * EXCLUDE (hashtags, reactions), reactions.likes AS "reactions.likes",
        reactions.shares AS "reactions.shares", reactions.comments AS "reactions.comments"
    FROM social_data_raw
) UNPIVOT INCLUDE NULLS (value FOR field IN (post_id, user_id, "timestamp", "text",
    "reactions.likes", "reactions.shares", "reactions.comments"))
UNION ALL
SELECT 'logs', _id, received_at, 'log', log FROM logs_raw
