SELECT region_name, category, {{money_totals}} FROM ({{reported_lines}}) GROUP BY ROLLUP (region_name, category)
