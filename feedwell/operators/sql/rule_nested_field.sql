-- uses: read_posts
SELECT _id, reactions.likes AS likes, like_count IS NOT NULL AS passes FROM read_posts
