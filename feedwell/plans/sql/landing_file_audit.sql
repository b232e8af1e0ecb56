-- uses: read_files
SELECT event_id, path,
    CASE WHEN NOT is_delivery THEN 'ignored'
        WHEN event_type = 'modified' AND modified_at
            = lag(modified_at) OVER (PARTITION BY path, event_type ORDER BY event_id)
            THEN 'unchanged'
        WHEN content IS NULL THEN 'missing'
        WHEN content = '' THEN 'empty'
        WHEN read_files.records IS NULL THEN 'malformed'
        ELSE 'read' END AS outcome,
    if(outcome = 'read', read_files.records, 0) AS records
FROM read_files
