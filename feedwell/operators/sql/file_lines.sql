-- uses: read_files
SELECT event_id, path, file_name, is_delivery, line,
    regexp_replace(line, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS log
FROM (SELECT event_id, path, file_name, is_delivery, unnest(lines) AS line FROM read_files)
