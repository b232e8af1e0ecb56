-- uses: file_lines
SELECT event_id, line FROM file_lines WHERE is_delivery
