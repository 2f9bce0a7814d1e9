SELECT report_name, row_count, control_total::DECIMAL(30, 4) AS control_total FROM (
    SELECT 'top_customers', count(*), sum(total_sales) FROM ({{top_customers}})
    UNION ALL SELECT 'customer_ranking', count(*), sum(total_sales)::DECIMAL(30, 4) FROM ({{customer_ranking}})
    UNION ALL SELECT 'monthly_running_total', count(*), sum(monthly_sales)::DECIMAL(30, 4) FROM ({{monthly_running_total}})
    UNION ALL SELECT 'monthly_growth', count(*), sum(total_sales)::DECIMAL(30, 4) FROM ({{monthly_growth}})
    UNION ALL SELECT 'top_products_by_category', count(*), sum(total_sales)::DECIMAL(30, 4) FROM ({{top_products_by_category}})
    UNION ALL SELECT 'customer_rfm', count(*), sum(monetary)::DECIMAL(30, 4) FROM ({{customer_rfm}})
    UNION ALL SELECT 'above_average_lines', count(*), sum(sales) FROM ({{above_average_lines}})
    UNION ALL SELECT 'profit_segments', count(*), sum(sales) FROM ({{profit_segments}})
    UNION ALL SELECT 'regional_rollup', count(*), sum(total_sales)::DECIMAL(30, 4) FROM ({{regional_rollup}})
    UNION ALL SELECT 'sales_report', count(*), sum(total_sales)::DECIMAL(30, 4) FROM ({{sales_report}})
    UNION ALL SELECT 'kpi_dashboard', count(*), sum(total_sales)::DECIMAL(30, 4) FROM ({{kpi_dashboard}})
) reports(report_name, row_count, control_total)
