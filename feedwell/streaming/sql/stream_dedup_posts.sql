-- uses: read_posts
SELECT post_id, _id, user_id, text, like_count AS likes, share_count AS shares,
    comment_count AS comments, received_at
FROM read_posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, _id) = 1
    AND violations IN ('', 'duplicate')
