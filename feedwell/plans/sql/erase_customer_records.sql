-- uses: read_transactions, read_posts, feed_names
WITH records AS (
    SELECT 'transactions' AS feed, _id, _id AS key, customer_id AS person, violations
    FROM read_transactions
    UNION ALL SELECT 'social_data', _id, post_id, user_id, violations FROM read_posts
    UNION ALL SELECT 'logs', _id, _id, string_split(log, ' ')[3], '' FROM logs_raw
), marked AS (
    SELECT *, coalesce(list_contains(
        if(feed = 'social_data', ['user_500000', 'user_1000000'], ['500000', '1000000', '1000001']),
        lower(trim(person, ' '))), false) AS is_erased
    FROM records
), judged AS (
    SELECT *, NOT is_erased AND violations IN ('', 'duplicate')
        AND row_number() OVER (PARTITION BY feed, key, is_erased ORDER BY _id) = 1 AS is_staged
    FROM marked
)
SELECT feed, count(*) FILTER (is_erased AND violations = '') AS erased_staged,
    count(*) FILTER (is_erased AND violations <> '') AS erased_quarantined,
    count(*) FILTER (NOT is_erased) AS raw_rows, count(*) FILTER (is_staged) AS staged_rows,
    raw_rows - staged_rows AS quarantined_rows, staged_rows / greatest(raw_rows, 1) AS kpi_value
FROM feed_names LEFT JOIN judged USING (feed)
WHERE feed <> 'ad_campaign'
GROUP BY feed
