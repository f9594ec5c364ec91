SELECT cst_key FROM silver_customers WHERE cst_key <> trim(cst_key, ' ')
