-- uses: read_posts
SELECT DISTINCT _id, user_id, event_time, like_count, share_count, comment_count, lower(tag) AS tag
FROM (SELECT *, unnest(hashtags) AS tag FROM read_posts)
WHERE violations = '' AND tag <> ''
