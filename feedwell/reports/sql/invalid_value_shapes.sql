-- uses: raw_cells, verdicts
SELECT feed, field,
    regexp_replace(regexp_replace(value, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS failed_rows, min(value) AS example
FROM raw_cells JOIN verdicts USING (feed, _id)
WHERE value IS NOT NULL
    AND list_contains(string_split(violations, ','), replace(field, 'reactions.', ''))
GROUP BY ALL
