-- uses: read_files
SELECT path, modified_at, if(modified_at < TIMESTAMPTZ '2025-03-31 00:00:00+00', 1, 2) AS run_no,
    coalesce(read_files.records, 0) AS records
FROM read_files
WHERE is_delivery
QUALIFY event_id = max(event_id) OVER (PARTITION BY path, modified_at)
