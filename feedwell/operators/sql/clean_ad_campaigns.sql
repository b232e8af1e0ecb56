-- uses: read_ads
SELECT _id, ad_id, campaign_id, timestamp, impression_count::BIGINT AS impressions,
    click_count::BIGINT AS clicks, conversion_count::BIGINT AS conversions, spend_value AS spend,
    currency
FROM read_ads
WHERE violations = ''
