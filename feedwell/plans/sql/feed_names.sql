SELECT unnest(['transactions', 'ad_campaign', 'social_data', 'logs']) AS feed
