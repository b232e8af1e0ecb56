-- uses: screened_messages
SELECT partition_no, msg_offset, reason
FROM screened_messages
WHERE reason IN ('no_value', 'bad_utf8', 'bad_json', 'not_object', 'empty_object')
