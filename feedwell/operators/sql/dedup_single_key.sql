-- uses: read_posts
SELECT _id, post_id, user_id, timestamp, text, tag_text AS hashtags, reactions.*
FROM read_posts
WHERE copy_no = 1
