SELECT 'ad_campaign' AS feed, ad_id AS record_key, campaign_id, count(*) AS copies,
    count(DISTINCT (timestamp, impressions, clicks, conversions, spend, currency)) AS variants,
    min(_id) AS kept_id
FROM ad_campaign_raw
WHERE ad_id IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY ad_id, campaign_id
HAVING count(*) > 1
UNION ALL
SELECT 'social_data', post_id, '', count(*),
    count(DISTINCT (user_id, timestamp, text, hashtags, reactions)), min(_id)
FROM social_data_raw
WHERE post_id IS NOT NULL
GROUP BY post_id
HAVING count(*) > 1
