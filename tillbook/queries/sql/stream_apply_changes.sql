SELECT {{line_columns}} FROM ({{replay_order_changes}})
