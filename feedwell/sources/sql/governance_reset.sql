-- uses: governance_report
SELECT kpi_name AS "KPI_name", kpi_value AS "KPI_value"
FROM governance_report
WHERE kpi_name = 'KPI_fiability_transactions'
