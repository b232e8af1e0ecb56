WITH matched AS (
    SELECT _id, regexp_extract(log,
        '^([^ ]+) [^ ]+ ([^ ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]+) [^ "]+" ([^ ]+) ([^ ]+)'
            || ' "([^"]*)" "([^"]*)"$',
        ['ip', 'user', 'time', 'method', 'url', 'status', 'bytes', 'referrer', 'agent']) AS found
    FROM logs_raw
), pieces AS (
    SELECT _id, if(found.ip <> '', found, NULL) AS p FROM matched
)
SELECT _id, p IS NOT NULL AS well_formed, p.ip, nullif(p.user, '-') AS customer_id,
    p.time AS timestamp,
    CASE WHEN regexp_full_match(p.time,
        '\d\d/[A-Z][a-z][a-z]/(19[7-9]\d|20\d\d):([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d')
        AND p.time[23:26] <= '1800'
        THEN try_strptime(p.time[1:20], '%d/%b/%Y:%H:%M:%S') - to_minutes(
            if(p.time[22] = '-', -1, 1) * (60 * p.time[23:24]::INT + p.time[25:26]::INT))
        END AS event_time,
    p.method, p.url, split_part(p.url, '?', 1) AS path,
    try_cast(regexp_extract(p.status, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        AS status,
    try_cast(regexp_extract(p.bytes, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
        ::BIGINT AS bytes,
    p.referrer, p.agent
FROM pieces
