-- uses: verdicts, union_feeds
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY _id))::INT AS position, _id,
    count(*) OVER (PARTITION BY feed) AS invalid_rows,
    regexp_replace(value, '"_id":(\{[^}]*\}|"([^"\\]|\\.)*"),', '') AS record
FROM verdicts JOIN union_feeds USING (feed, _id)
WHERE violations <> ''
QUALIFY position <= 20
