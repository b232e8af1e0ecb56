-- uses: quality_counts
SELECT *, clean_rows / greatest(clean_rows + invalid_rows, 1) AS kpi_value
FROM quality_counts
WHERE feed = 'ad_campaign'
