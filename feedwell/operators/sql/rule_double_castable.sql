-- uses: read_ads
SELECT _id, spend, spend_value IS NOT NULL AS passes FROM read_ads
