{{kpi_dashboard}}
