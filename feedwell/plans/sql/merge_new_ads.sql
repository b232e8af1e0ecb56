-- uses: clean_ad_campaigns
SELECT clean_ad_campaigns.*,
    if(received_at < TIMESTAMPTZ '2025-03-31 00:00:00+00', 1, 2) AS load_no
FROM clean_ad_campaigns JOIN ad_campaign_raw USING (_id)
