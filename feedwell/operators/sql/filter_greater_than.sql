-- uses: clean_ad_campaigns
SELECT * FROM clean_ad_campaigns WHERE clicks > 50
