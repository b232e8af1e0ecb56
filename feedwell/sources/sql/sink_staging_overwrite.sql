-- uses: curate_ad_campaigns
SELECT * FROM curate_ad_campaigns
