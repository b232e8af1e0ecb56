-- uses: curate_social_posts
SELECT * FROM curate_social_posts WHERE user_id = 'user_500000' ORDER BY _id LIMIT 5
