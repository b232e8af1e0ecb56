SELECT partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(value) FILTER (copy_no > 1) AS repeated_payloads
FROM (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS step,
        row_number() OVER (PARTITION BY value ORDER BY produced_at, partition_no, msg_offset)
            AS copy_no
    FROM topic_messages
)
GROUP BY partition_no
