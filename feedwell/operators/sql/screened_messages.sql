WITH texts AS (
    SELECT *, try(decode(value)) AS payload FROM topic_messages
), parsed AS (
    -- DuckDB lets a trailing comma pass.
    SELECT *, if(json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]'), payload, NULL) AS doc
    FROM texts
)
SELECT *, json_keys(doc) AS top_keys, lower(doc ->> '/_id/$oid') AS object_id,
    CASE WHEN value IS NULL THEN 'no_value'
        WHEN payload IS NULL THEN 'bad_utf8'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN len(top_keys) = 0 THEN 'empty_object'
        WHEN contains(array_to_string(top_keys, ''), '$') THEN 'dollar_key'
        WHEN json_type(doc, '/_id/$oid') <> 'VARCHAR'
            OR NOT regexp_full_match(object_id, '[0-9a-f]{24}') THEN 'bad_oid'
        END AS reason
FROM parsed
