-- uses: hits
WITH pauses AS (
    SELECT *, epoch(event_time) - lag(epoch(event_time))
        OVER (PARTITION BY ip, agent ORDER BY event_time, _id) AS pause
    FROM hits
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
        OVER (PARTITION BY ip, agent ORDER BY event_time, _id) AS session_no
    FROM pauses
)
SELECT ip, agent, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS hits, first(path ORDER BY event_time, _id) AS entry_path,
    last(path ORDER BY event_time, _id) AS exit_path
FROM numbered
GROUP BY ip, agent, session_no
