-- uses: screened_messages
WITH repaired AS (
    SELECT partition_no, msg_offset, reason, CASE
        WHEN reason = 'bad_utf8' THEN [array_to_string(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(value), '..')], '')]
        WHEN reason = 'not_object' THEN json_extract(doc, '$[*]')::VARCHAR[]
        WHEN reason IN ('dollar_key', 'bad_oid') THEN [payload] END AS texts
    FROM screened_messages
), elements AS (
    SELECT *, if(json_valid(text), text, NULL) AS doc,
        [key FOR key IN json_keys(doc) IF NOT (reason = 'dollar_key' AND contains(key, '$')
            OR reason = 'bad_oid' AND key = '_id')] AS kept
    FROM (SELECT *, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM repaired)
)
SELECT partition_no, msg_offset, place::INT AS element_no, reason,
    CASE WHEN list_has_all(kept, ['ad_id', 'campaign_id']) THEN 'ad_campaign'
        WHEN list_has_all(kept, ['transaction_id', 'customer_id']) THEN 'transactions'
        WHEN list_contains(kept, 'log') THEN 'logs'
        ELSE 'social_data' END AS feed,
    doc ->> CASE feed WHEN 'ad_campaign' THEN 'ad_id' WHEN 'transactions' THEN 'transaction_id'
        WHEN 'logs' THEN 'log' ELSE 'post_id' END AS record_key
FROM elements
WHERE len(kept) > 0 AND NOT contains(array_to_string(kept, ''), '$') AND (
    reason = 'bad_oid' OR json_type(doc, '/_id/$oid') IS NULL
    OR json_type(doc, '/_id/$oid') = 'VARCHAR'
        AND regexp_full_match(doc ->> '/_id/$oid', '[0-9a-fA-F]{24}'))
