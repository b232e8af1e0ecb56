-- uses: read_posts
SELECT post_id, bad._id AS displacing_id, good._id AS recovered_id, good.user_id, good.text,
    count(*) OVER (PARTITION BY post_id) AS valid_copies
FROM read_posts AS bad JOIN read_posts AS good USING (post_id)
WHERE bad.copy_no = 1 AND bad.violations <> '' AND good.violations = 'duplicate'
QUALIFY good._id = min(good._id) OVER (PARTITION BY post_id)
