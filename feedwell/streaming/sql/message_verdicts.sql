-- uses: decode_messages, stream_curate_transactions
WITH measured AS (
    SELECT *,
        list_transform([impressions, clicks, conversions], lambda n:
            try_cast(regexp_extract(n, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        ) AS counters,
        list_transform([spend, likes, shares, comments], lambda n: regexp_full_match(n,
            '(?i)[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)[[:space:]]*'
        )) AS numeric,
        row_number() OVER (
            PARTITION BY feed, ad_id, campaign_id, post_id
            ORDER BY produced_at, partition_no, msg_offset
        ) = 1 AS is_first
    FROM decode_messages JOIN topic_messages USING (partition_no, msg_offset)
)
SELECT measured.*, coalesce(
    feed = 'logs' OR staged.version IS NOT NULL
        OR is_first AND (ad_id || campaign_id || timestamp) IS NOT NULL AND measured.numeric[1]
            AND counters[1] >= counters[2] AND counters[3] IS NOT NULL
        OR is_first AND (post_id || timestamp || text) IS NOT NULL
            AND measured.numeric[2:4] = [true, true, true],
    false) AS is_clean
FROM measured LEFT JOIN stream_curate_transactions AS staged USING (partition_no, msg_offset)
