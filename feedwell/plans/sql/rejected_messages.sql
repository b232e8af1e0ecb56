-- uses: screened_messages
SELECT partition_no, msg_offset, reason, octet_length(value) AS size_bytes
FROM screened_messages
WHERE reason IS NOT NULL
