-- uses: hits
WITH pauses AS (
    SELECT *, epoch(event_time) - lag(epoch(event_time))
        OVER (PARTITION BY customer_id ORDER BY event_time, _id) AS pause
    FROM hits
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, if(status BETWEEN 200 AND 399, path, '') AS served, count(*) FILTER (pause > 1800)
        OVER (PARTITION BY customer_id ORDER BY event_time, _id) AS session_no
    FROM pauses
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS hits,
    bool_or(served = '/cart/add') AND NOT bool_or(served = '/checkout') AS abandoned_cart
FROM numbered
GROUP BY customer_id, session_no
