WITH named AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS file_name,
        regexp_replace(content, '\r\n?', chr(10), 'g') AS body
    FROM landing_files
)
SELECT *,
    event_type IN ('created', 'modified') AND file_name IN (
        'transactions.csv', 'ad_campaign_data.json', 'social_data.json', 'server_logs.txt'
    ) AS is_delivery,
    -- DuckDB lets a trailing comma pass.
    if(file_name LIKE '%.json' AND json_valid(body) AND regexp_matches(body, '^\s*\[')
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]'),
        body, NULL) AS json_body,
    if(file_name LIKE '%.csv', if(starts_with(body, chr(10)), [''], [])
        || regexp_extract_all(body, '(?:[^"\n]|"[^"]*")+'), NULL) AS csv_rows,
    if(file_name LIKE '%.txt', list_filter(string_split(body, chr(10)),
        lambda line: regexp_matches(line, '[^\pZ\t-\r\x{85}]')), NULL) AS lines,
    coalesce(json_array_length(json_body)::BIGINT, len(csv_rows[2:]), len(lines)) AS records
FROM named
