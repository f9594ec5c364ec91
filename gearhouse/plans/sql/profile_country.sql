SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry ASC NULLS FIRST
