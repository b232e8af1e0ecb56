WITH contents AS (
    SELECT 'transactions' AS feed, _id, to_json(struct_pack(transaction_id, customer_id,
        transaction_date, product_id, quantity, total_amount, payment_method, transaction_status
    )) AS fields
    FROM transactions_raw
    UNION ALL
    SELECT 'ad_campaign', _id, to_json(struct_pack(ad_id, campaign_id, timestamp, impressions,
        clicks, conversions, spend, currency))
    FROM ad_campaign_raw
    UNION ALL
    SELECT 'social_data', _id,
        to_json(struct_pack(post_id, user_id, timestamp, text, hashtags, reactions))
    FROM social_data_raw
    UNION ALL
    SELECT 'logs', _id, to_json(struct_pack(log)) FROM logs_raw
)
SELECT feed, _id,
    '{"_id":'
        || if(regexp_full_match(_id, '[0-9a-fA-F]{24}'), json_object('$oid', _id), to_json(_id))
        || ',' || substr(fields, 2) AS value
FROM contents
