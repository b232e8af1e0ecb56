-- uses: clean_ad_campaigns
WITH totals AS (
    SELECT campaign_id, coalesce(currency, 'unknown') AS currency, count(*) AS ads,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        sum(conversions)::BIGINT AS conversions,
        coalesce(sum(spend) FILTER (isfinite(spend)), 0) AS spend,
        first(ad_id ORDER BY conversions DESC, ad_id) AS best_ad_id
    FROM clean_ad_campaigns
    GROUP BY 1, 2
)
SELECT * EXCLUDE (best_ad_id), clicks / nullif(impressions, 0) AS click_rate,
    conversions / nullif(clicks, 0) AS conversion_rate, spend / nullif(clicks, 0) AS cost_per_click,
    best_ad_id
FROM totals
