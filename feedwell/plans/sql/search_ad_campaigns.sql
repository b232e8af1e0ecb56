-- uses: curate_ad_campaigns
SELECT * FROM curate_ad_campaigns WHERE clicks > 50 ORDER BY _id LIMIT 100
