-- uses: clean_ad_campaigns
SELECT *, '1.5.4' AS version FROM clean_ad_campaigns
