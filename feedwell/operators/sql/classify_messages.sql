-- uses: accepted_messages
SELECT partition_no, msg_offset, feed FROM accepted_messages
