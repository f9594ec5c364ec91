SELECT id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance
FROM erp_px_cat_g1v2
