-- uses: read_ads
SELECT _id, clicks, impressions, coalesce(impression_count >= click_count, false) AS passes
FROM read_ads
