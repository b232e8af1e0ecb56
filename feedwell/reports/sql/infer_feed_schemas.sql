-- uses: accepted_messages
WITH members AS (
    SELECT partition_no, msg_offset, feed, produced_at, member.key AS field, member.type,
        member.value AS content
    FROM accepted_messages, json_each(doc) AS member
), fields AS (
    SELECT * EXCLUDE (content) FROM members
    UNION ALL
    SELECT partition_no, msg_offset, feed, produced_at, field || '.' || child.key, child.type
    FROM members, json_each(content) AS child
    WHERE members.type = 'OBJECT'
), counts AS (
    SELECT feed, field,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type LIKE '%BIGINT' THEN 'integer'
            WHEN type = 'DOUBLE' THEN 'float' ELSE lower(type) END AS json_type,
        count(DISTINCT (partition_no, msg_offset)) AS messages,
        min(produced_at) AS first_seen, max(produced_at) AS last_seen
    FROM fields
    GROUP BY ALL
)
SELECT * EXCLUDE (seen),
    CASE WHEN seen IS NULL THEN 'null' WHEN len(seen) = 1 THEN seen[1]
        WHEN list_sort(seen) = ['float', 'integer'] THEN 'float' ELSE 'string' END AS inferred_type
FROM (
    SELECT *, list(json_type) FILTER (json_type <> 'null') OVER (PARTITION BY feed, field) AS seen
    FROM counts
)
