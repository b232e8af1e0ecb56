-- uses: union_feeds
SELECT *, len(list_filter(json_type(value, '$.*'), lambda kind: kind = 'NULL'))::INT AS null_fields
FROM union_feeds
