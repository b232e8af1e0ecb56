-- uses: purchases
SELECT ['day_method', 'day', 'method', 'total'][1 + grouping(day, payment_method)] AS level,
    day, payment_method, count(*) AS purchases, count(DISTINCT customer_id) AS customers,
    sum(units)::BIGINT AS units, sum(amount) AS revenue
FROM (SELECT *, event_time::DATE AS day FROM purchases)
GROUP BY CUBE (day, payment_method)
HAVING count(*) > 0
