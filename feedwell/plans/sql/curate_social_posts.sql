-- uses: clean_social_posts
SELECT *, '1.5.4' AS version FROM clean_social_posts
