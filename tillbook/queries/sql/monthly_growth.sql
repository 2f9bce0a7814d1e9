SELECT month, amount AS total_sales, base AS prev_month_sales, {{growth}} AS growth_pct
FROM (SELECT month, monthly_sales AS amount, lag(monthly_sales) OVER (ORDER BY month) AS base FROM ({{monthly_running_total}}))
