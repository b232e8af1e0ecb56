SELECT produced_at, partition_no, msg_offset, octet_length(value) AS size_bytes FROM topic_messages
