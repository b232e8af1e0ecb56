-- uses: governance_report
SELECT kpi_name, kpi_value FROM governance_report
