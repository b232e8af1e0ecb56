-- uses: read_ads
SELECT _id, ad_id, campaign_id, timestamp, impressions, clicks, conversions, spend, currency
FROM read_ads
WHERE copy_no = 1
