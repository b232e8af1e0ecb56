-- uses: accepted_messages
SELECT partition_no, msg_offset, feed, object_id, payload FROM accepted_messages
