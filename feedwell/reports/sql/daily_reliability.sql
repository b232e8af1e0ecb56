-- uses: verdicts
WITH days AS (
    SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS day,
        count(*) FILTER (violations = '') AS clean_rows,
        count(*) FILTER (violations <> '') AS invalid_rows
    FROM verdicts
    GROUP BY ALL
)
SELECT *, clean_rows / (clean_rows + invalid_rows) AS kpi_value, (
    SELECT sum(clean_rows) / sum(clean_rows + invalid_rows)
    FROM days AS recent
    WHERE recent.feed = days.feed AND days.day - recent.day BETWEEN 0 AND 6
) AS kpi_7d
FROM days
