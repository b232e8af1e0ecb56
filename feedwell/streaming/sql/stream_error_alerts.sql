-- uses: hits
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
    count(*) AS hits, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    server_errors / count(*) AS error_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM hits)
GROUP BY 1
HAVING server_errors >= 2 AND 10 * server_errors >= count(*)
