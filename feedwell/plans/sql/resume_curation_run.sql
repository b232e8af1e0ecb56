-- uses: quality_counts
SELECT feed, clean_rows AS staged_rows, invalid_rows AS quarantined_rows,
    if(clean_rows > 0, '1.5.4', NULL) AS version, 1::BIGINT AS kpi_rows,
    clean_rows / greatest(clean_rows + invalid_rows, 1) AS kpi_value
FROM quality_counts
