SELECT *,
    try_cast(regexp_extract(impressions, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        AS impression_count,
    try_cast(regexp_extract(clicks, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        AS click_count,
    try_cast(regexp_extract(conversions, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        AS conversion_count,
    try_cast(regexp_extract(spend,
        '(?i)^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)[[:space:]]*$',
        1) AS DOUBLE) AS spend_value,
    CASE WHEN regexp_full_match(timestamp,
        '(19[7-9]\d|20\d\d)-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
    row_number() OVER (PARTITION BY ad_id, campaign_id ORDER BY _id) AS copy_no,
    concat_ws(',',
        if(ad_id IS NULL, 'ad_id', NULL),
        if(campaign_id IS NULL, 'campaign_id', NULL),
        if(click_count IS NULL, 'clicks', NULL),
        if(click_count > impression_count, 'clicks_over_impressions', NULL),
        if(conversion_count IS NULL, 'conversions', NULL),
        if(copy_no > 1, 'duplicate', NULL),
        if(impression_count IS NULL, 'impressions', NULL),
        if(spend_value IS NULL, 'spend', NULL),
        if(timestamp IS NULL, 'timestamp', NULL)) AS violations
FROM ad_campaign_raw
