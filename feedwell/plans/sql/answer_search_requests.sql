-- uses: search_matches
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY _id))::INT AS position,
    _id, record_key
FROM search_matches
QUALIFY position <= most
