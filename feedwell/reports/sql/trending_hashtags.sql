-- uses: post_tags
WITH daily AS (
    SELECT event_time::DATE AS day, tag, count(*) AS posts
    FROM post_tags
    WHERE event_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT daily.*, coalesce(sum(earlier.posts), 0)::BIGINT AS prior_posts,
        7 * daily.posts - prior_posts AS rise
    FROM daily
    LEFT JOIN daily AS earlier
        ON earlier.tag = daily.tag AND earlier.day BETWEEN daily.day - 7 AND daily.day - 1
    GROUP BY daily.day, daily.tag, daily.posts
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY rise DESC, tag))::INT AS position,
    tag, posts, prior_posts, rise
FROM compared
WHERE rise > 0
QUALIFY position <= 10
