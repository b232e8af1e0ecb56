-- uses: quality_counts
SELECT 'KPI_fiability_' || feed AS kpi_name,
    clean_rows / greatest(clean_rows + invalid_rows, 1) AS kpi_value, clean_rows, invalid_rows
FROM quality_counts
