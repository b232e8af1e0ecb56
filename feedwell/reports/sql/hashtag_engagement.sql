-- uses: post_tags
SELECT tag, count(*) AS posts, count(DISTINCT user_id) AS users,
    sum(if(isfinite(like_count), like_count, 0)) AS likes,
    sum(if(isfinite(share_count), share_count, 0)) AS shares,
    sum(if(isfinite(comment_count), comment_count, 0)) AS comments,
    (likes + shares + comments) / posts AS engagement
FROM post_tags
GROUP BY tag
