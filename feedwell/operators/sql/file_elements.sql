-- uses: read_files
SELECT event_id, file_name, is_delivery, generate_subscripts(elements, 1) - 1 AS place,
    unnest(elements) AS element
FROM (SELECT *, json_extract(json_body, '$[*]') AS elements FROM read_files)
