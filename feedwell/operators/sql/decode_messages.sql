-- uses: accepted_messages
-- DuckDB respells numbers such as 1.50, so this holds where they are written in shortest form.
WITH owned AS (
    SELECT partition_no, msg_offset, feed,
        if(feed = 'transactions', doc, NULL) AS sale, if(feed = 'ad_campaign', doc, NULL) AS ad,
        if(feed = 'social_data', doc, NULL) AS post, if(feed = 'logs', doc, NULL) AS line
    FROM accepted_messages
)
SELECT partition_no, msg_offset, feed,
    sale ->> 'transaction_id' AS transaction_id, sale ->> 'customer_id' AS customer_id,
    sale ->> 'transaction_date' AS transaction_date, sale ->> 'product_id' AS product_id,
    sale ->> 'quantity' AS quantity, sale ->> 'total_amount' AS total_amount,
    sale ->> 'payment_method' AS payment_method,
    sale ->> 'transaction_status' AS transaction_status,
    ad ->> 'ad_id' AS ad_id, ad ->> 'campaign_id' AS campaign_id,
    coalesce(ad, post) ->> 'timestamp' AS timestamp,
    ad ->> 'impressions' AS impressions, ad ->> 'clicks' AS clicks,
    ad ->> 'conversions' AS conversions, ad ->> 'spend' AS spend, ad ->> 'currency' AS currency,
    post ->> 'post_id' AS post_id, post ->> 'user_id' AS user_id, post ->> 'text' AS text,
    if(json_type(post, '$.hashtags') = 'ARRAY',
        coalesce(array_to_string(post ->> '$.hashtags[*]', ','), ''), NULL) AS hashtags,
    post ->> '$.reactions.likes' AS likes, post ->> '$.reactions.shares' AS shares,
    post ->> '$.reactions.comments' AS comments, line ->> 'log' AS log
FROM owned
