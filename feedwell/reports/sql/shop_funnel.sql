-- uses: hits
WITH steps AS (
    SELECT event_time::DATE AS day, (ip, agent) AS visitor, path, event_time
    FROM hits
    WHERE status BETWEEN 200 AND 399
), viewed AS (
    SELECT * FROM steps WHERE starts_with(path, '/product/')
), carted AS (
    SELECT *
    FROM steps SEMI JOIN viewed ON viewed.day = steps.day AND viewed.visitor = steps.visitor
        AND viewed.event_time <= steps.event_time
    WHERE path = '/cart/add'
), paid AS (
    SELECT *
    FROM steps SEMI JOIN carted ON carted.day = steps.day AND carted.visitor = steps.visitor
        AND carted.event_time <= steps.event_time
    WHERE path = '/checkout'
)
SELECT day, count(DISTINCT visitor) AS visitors,
    (SELECT count(DISTINCT visitor) FROM viewed WHERE viewed.day = steps.day) AS viewed,
    (SELECT count(DISTINCT visitor) FROM carted WHERE carted.day = steps.day) AS carted,
    (SELECT count(DISTINCT visitor) FROM paid WHERE paid.day = steps.day) AS checked_out
FROM steps
GROUP BY day
