-- uses: read_files, file_lines
WITH versions AS (
    SELECT event_id, lead(event_id) OVER (PARTITION BY path ORDER BY event_id) AS next_id
    FROM read_files
    WHERE is_delivery AND file_name = 'server_logs.txt' AND content IS NOT NULL
)
SELECT event_id, path, log FROM file_lines JOIN versions USING (event_id)
EXCEPT ALL
SELECT next_id, path, log FROM file_lines JOIN versions USING (event_id)
