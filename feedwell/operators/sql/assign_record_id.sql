-- uses: assign_record_ids
SELECT partition_no, msg_offset, record_id FROM assign_record_ids
