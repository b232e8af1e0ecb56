-- uses: quality_counts
SELECT feed, clean_rows + invalid_rows AS raw_rows, 'KPI_fiability_' || feed AS kpi_name
FROM quality_counts
