-- uses: read_posts
SELECT _id, post_id, user_id, timestamp, text, tag_text AS hashtags, like_count AS likes,
    share_count AS shares, comment_count AS comments
FROM read_posts
WHERE violations = ''
