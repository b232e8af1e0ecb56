-- uses: verdicts, feed_names
SELECT feed, count(*) FILTER (violations = '') AS clean_rows,
    count(*) FILTER (violations <> '') AS invalid_rows
FROM feed_names LEFT JOIN verdicts USING (feed)
GROUP BY feed
