-- uses: read_files
SELECT event_id, file_name, records FROM read_files WHERE is_delivery AND records > 0
