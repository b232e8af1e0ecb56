-- uses: read_ads
SELECT ad_id, campaign_id, _id, event_time AS reported_at, impression_count::BIGINT AS impressions,
    click_count::BIGINT AS clicks, conversion_count::BIGINT AS conversions, spend_value AS spend,
    currency
FROM read_ads
WHERE violations IN ('', 'duplicate') AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id, campaign_id ORDER BY event_time DESC, _id DESC) = 1
