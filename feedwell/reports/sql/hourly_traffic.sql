-- uses: hits
SELECT date_trunc('hour', event_time) AS hour_start,
    regexp_extract(path, '^[^/]*/?[^/]*') AS section, count(*) AS hits,
    count(DISTINCT ip) AS visitors, count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM hits
GROUP BY 1, 2
