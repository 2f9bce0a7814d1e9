CASE WHEN profit > 500 THEN 'High Profit' WHEN profit > 100 THEN 'Medium Profit' WHEN profit > 0 THEN 'Low Profit'
    WHEN profit = 0 THEN 'Break Even' ELSE 'Loss' END
