CASE WHEN spend >= 5000 THEN 'High Value' WHEN spend >= 1000 THEN 'Mid Value' ELSE 'Low Value' END
