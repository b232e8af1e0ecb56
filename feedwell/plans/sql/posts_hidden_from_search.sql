-- uses: search_calls, read_posts
WITH authors AS (
    SELECT user_id, count(*) FILTER (violations = '') AS staged_posts,
        count(*) FILTER (violations <> '' AND copy_no = 1) AS hidden_posts
    FROM read_posts
    GROUP BY user_id
)
SELECT user_id, count(*) AS searches, staged_posts, hidden_posts
FROM authors JOIN search_calls ON route = 'social' AND term = user_id AND most >= 1
WHERE hidden_posts > 0
GROUP BY ALL
