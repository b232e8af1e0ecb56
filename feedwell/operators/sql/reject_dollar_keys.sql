-- uses: screened_messages
SELECT partition_no, msg_offset, payload FROM screened_messages WHERE reason = 'dollar_key'
