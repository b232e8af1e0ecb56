-- uses: accepted_messages
SELECT array_to_string(list_sort(top_keys), ',') AS key_set, count(*) AS messages,
    min(produced_at) AS first_seen, max(produced_at) AS last_seen,
    first(partition_no ORDER BY produced_at, partition_no, msg_offset) AS partition_no,
    first(msg_offset ORDER BY produced_at, partition_no, msg_offset) AS msg_offset
FROM accepted_messages
WHERE feed = 'social_data' AND NOT list_contains(top_keys, 'post_id')
GROUP BY 1
