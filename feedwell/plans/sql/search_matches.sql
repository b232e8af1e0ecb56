-- uses: search_calls, clean_transactions, clean_social_posts, clean_ad_campaigns
SELECT request_id, most, _id, transaction_id AS record_key
FROM search_calls JOIN clean_transactions ON route = 'transactions' AND payment_method = term
UNION ALL
SELECT request_id, most, _id, post_id
FROM search_calls JOIN clean_social_posts ON route = 'social' AND user_id = term
UNION ALL
SELECT request_id, most, _id, ad_id
FROM search_calls JOIN clean_ad_campaigns ON route = 'adcampaign' AND clicks > threshold
