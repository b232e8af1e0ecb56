-- uses: message_verdicts, feed_names
SELECT feed, count(*) FILTER (is_clean) AS clean_rows, count(*) FILTER (NOT is_clean) AS invalid_rows,
    clean_rows / greatest(count(is_clean), 1) AS kpi_value
FROM feed_names LEFT JOIN message_verdicts USING (feed)
GROUP BY feed
