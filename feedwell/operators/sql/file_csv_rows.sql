-- uses: read_files
WITH split AS (
    SELECT event_id, file_name, is_delivery, generate_subscripts(csv_rows, 1) AS row_no,
        list_transform(regexp_extract_all(unnest(csv_rows) || ',', '((?:[^",]|"[^"]*")*),', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM read_files
)
SELECT event_id, line.file_name, line.is_delivery, line.row_no - 2 AS place,
    if(header.cells = [''], map(), map(header.cells, list_resize(line.cells, len(header.cells))))
        AS record
FROM split AS line JOIN split AS header USING (event_id)
WHERE header.row_no = 1 AND line.row_no > 1
