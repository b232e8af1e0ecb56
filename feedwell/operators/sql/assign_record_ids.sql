-- uses: accepted_messages
WITH ids AS (
    SELECT *,
        CASE WHEN NOT list_contains(top_keys, '_id') THEN 'generated'
            WHEN object_id IS NOT NULL THEN 'oid'
            WHEN json_type(doc, '/_id') = 'VARCHAR' THEN 'text'
            ELSE 'other' END AS id_source,
        if(id_source = 'text', doc ->> '/_id', object_id) AS supplied_id
    FROM accepted_messages
)
SELECT partition_no, msg_offset, feed, id_source, supplied_id,
    CASE id_source WHEN 'generated' THEN sha256(partition_no || ':' || msg_offset)[1:24]
        WHEN 'other' THEN json_extract(doc, '/_id')::VARCHAR
        ELSE supplied_id END AS record_id,
    supplied_id IS NOT NULL AND row_number() OVER (
        PARTITION BY feed, id_source, supplied_id ORDER BY produced_at, partition_no, msg_offset
    ) > 1 AS is_conflict
FROM ids
