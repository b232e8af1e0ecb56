SELECT *,
    try_cast(regexp_extract(reactions.likes,
        '(?i)^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)[[:space:]]*$',
        1) AS DOUBLE) AS like_count,
    try_cast(regexp_extract(reactions.shares,
        '(?i)^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)[[:space:]]*$',
        1) AS DOUBLE) AS share_count,
    try_cast(regexp_extract(reactions.comments,
        '(?i)^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)[[:space:]]*$',
        1) AS DOUBLE) AS comment_count,
    CASE WHEN regexp_full_match(timestamp,
        '(19[7-9]\d|20\d\d)-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
    if(hashtags IS NULL, NULL, coalesce(array_to_string(hashtags, ','), '')) AS tag_text,
    row_number() OVER (PARTITION BY post_id ORDER BY _id) AS copy_no,
    concat_ws(',',
        if(comment_count IS NULL, 'comments', NULL),
        if(copy_no > 1, 'duplicate', NULL),
        if(like_count IS NULL, 'likes', NULL),
        if(post_id IS NULL, 'post_id', NULL),
        if(share_count IS NULL, 'shares', NULL),
        if(text IS NULL, 'text', NULL),
        if(timestamp IS NULL, 'timestamp', NULL)) AS violations
FROM social_data_raw
