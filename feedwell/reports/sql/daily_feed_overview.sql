-- uses: purchases, read_ads, read_posts, hits
WITH activity AS (
    SELECT event_time, amount FROM purchases
    UNION ALL BY NAME
    SELECT event_time, click_count, conversion_count FROM read_ads WHERE violations = ''
    UNION ALL BY NAME
    SELECT event_time, post_id FROM read_posts WHERE violations = ''
    UNION ALL BY NAME
    SELECT event_time, status FROM hits
)
SELECT event_time::DATE AS day, count(amount) AS purchases, coalesce(sum(amount), 0) AS revenue,
    coalesce(sum(click_count), 0)::BIGINT AS ad_clicks,
    coalesce(sum(conversion_count), 0)::BIGINT AS ad_conversions, count(post_id) AS posts,
    count(status) AS hits, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
FROM activity
WHERE event_time IS NOT NULL
GROUP BY 1
