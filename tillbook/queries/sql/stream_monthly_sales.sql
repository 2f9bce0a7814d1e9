SELECT month, monthly_sales, running_total, growth_pct
FROM ({{monthly_running_total}}) JOIN ({{monthly_growth}}) USING (month)
