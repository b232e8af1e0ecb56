-- uses: accepted_messages
SELECT partition_no, msg_offset, object_id FROM accepted_messages WHERE object_id IS NOT NULL
