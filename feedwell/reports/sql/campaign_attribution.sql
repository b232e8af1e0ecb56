-- uses: hits, purchases, clean_ad_campaigns
WITH touches AS (
    SELECT _id, customer_id, event_time, regexp_extract(
        '&' || substr(url, length(path) + 2), '&utm_campaign=([^&]*)', 1) AS campaign_id
    FROM hits
    WHERE customer_id IS NOT NULL AND campaign_id <> ''
), credited AS (
    SELECT amount,
        first(campaign_id ORDER BY touches.event_time DESC, touches._id DESC) AS campaign_id
    FROM purchases JOIN touches USING (customer_id)
    WHERE date_diff('second', touches.event_time, purchases.event_time) BETWEEN 0 AND 604800
    GROUP BY purchases._id, amount
)
SELECT campaigns.*, sales.*, ads.*
FROM (SELECT campaign_id, count(*) AS touches FROM touches GROUP BY 1) AS campaigns,
LATERAL (
    SELECT count(*) AS purchases, coalesce(sum(amount), 0) AS revenue
    FROM credited
    WHERE credited.campaign_id = campaigns.campaign_id
) AS sales,
LATERAL (
    SELECT coalesce(sum(conversions), 0)::BIGINT AS reported_conversions
    FROM clean_ad_campaigns
    WHERE clean_ad_campaigns.campaign_id = campaigns.campaign_id
) AS ads
