-- uses: read_posts
WITH earlier AS (
    SELECT *
    FROM read_posts
    WHERE received_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'
    QUALIFY _id = min(_id) OVER (PARTITION BY post_id) AND violations IN ('', 'duplicate')
), later AS (
    SELECT * FROM read_posts WHERE violations = ''
)
SELECT post_id,
    CASE WHEN earlier._id IS NULL THEN 'added' WHEN later._id IS NULL THEN 'removed'
        ELSE 'replaced' END AS change,
    earlier._id AS old_id, later._id AS new_id,
    earlier.like_count AS old_likes, later.like_count AS new_likes
FROM earlier FULL JOIN later USING (post_id)
WHERE earlier._id IS DISTINCT FROM later._id
