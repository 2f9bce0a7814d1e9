CASE WHEN days <= 30 THEN 'Active' WHEN days <= 90 THEN 'Warm' WHEN days <= 180 THEN 'Cooling' ELSE 'Inactive' END
