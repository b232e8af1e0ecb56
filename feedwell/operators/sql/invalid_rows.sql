-- uses: clean_ad_campaigns
SELECT * EXCLUDE (received_at) FROM ad_campaign_raw ANTI JOIN clean_ad_campaigns USING (_id)
