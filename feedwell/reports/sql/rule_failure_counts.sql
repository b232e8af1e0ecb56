-- uses: verdicts
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS raw_rows FROM verdicts
)
SELECT feed, violation, count(*) AS failed_rows,
    count(*) FILTER (violations = violation) AS sole_rows, count(*) / raw_rows AS failed_share
FROM (SELECT *, unnest(string_split(violations, ',')) AS violation FROM sized)
WHERE violations <> ''
GROUP BY feed, violation, raw_rows
