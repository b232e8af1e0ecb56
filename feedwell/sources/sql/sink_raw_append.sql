-- uses: assign_record_ids
SELECT partition_no, msg_offset, feed, record_id AS _id FROM assign_record_ids
