-- uses: read_posts
SELECT _id, post_id, user_id, timestamp, text, tag_text AS hashtags, reactions.*, violations
FROM read_posts
WHERE violations <> ''
