-- uses: raw_cells
WITH classed AS (
    SELECT feed, field, make_timestamp(epoch_us(received_at))::DATE AS day,
        CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '[[:space:]]*[+-]?\d+(\.\d*)?[[:space:]]*') THEN 'decimal'
            ELSE 'text' END AS class,
        count(*) AS n
    FROM raw_cells
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY feed, field, day) AS on_day,
        sum(n) OVER (PARTITION BY feed, field, class) / sum(n) OVER (PARTITION BY feed, field)
            AS overall
    FROM classed
)
SELECT feed, field, day, sum(n)::BIGINT AS received_rows,
    sum(greatest(on_day - overall, 0)) AS drift
FROM shares
GROUP BY ALL
