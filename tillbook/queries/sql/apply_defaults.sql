SELECT region_name, country FROM ({{build_regions}})
