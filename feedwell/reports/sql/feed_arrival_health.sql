-- uses: read_transactions, read_ads, read_posts, extract_log_fields
WITH arrivals AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day
    FROM (
        SELECT 'transactions' AS feed, received_at, event_time FROM read_transactions
        UNION ALL SELECT 'ad_campaign', received_at, event_time FROM read_ads
        UNION ALL SELECT 'social_data', received_at, event_time FROM read_posts
        UNION ALL
        SELECT 'logs', received_at, event_time FROM logs_raw JOIN extract_log_fields USING (_id)
    )
), calendar AS (
    SELECT feed, min(day) AS first_day,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM arrivals
    GROUP BY feed
), days AS (
    SELECT feed, day, first_day, count(received_at) AS received_rows,
        count(received_at) - count(event_time) AS undated_rows,
        count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_rows
    FROM calendar LEFT JOIN arrivals USING (feed, day)
    GROUP BY ALL
)
SELECT * EXCLUDE (first_day), if(day - first_day < 7, NULL, received_rows / nullif((
    SELECT avg(received_rows)
    FROM days AS earlier
    WHERE earlier.feed = days.feed AND days.day - earlier.day BETWEEN 1 AND 7
), 0)) AS volume_ratio
FROM days
