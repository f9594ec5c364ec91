SELECT 'bronze' AS layer, 'crm_cust_info' AS relation_name, count(*) AS row_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS relation_name, count(*) AS row_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS relation_name, count(*) AS row_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'erp_cust_az12' AS relation_name, count(*) AS row_count FROM erp_cust_az12
UNION ALL
SELECT 'bronze' AS layer, 'erp_loc_a101' AS relation_name, count(*) AS row_count FROM erp_loc_a101
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS relation_name, count(*) AS row_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS relation_name, count(*) AS row_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS relation_name, count(*) AS row_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS relation_name, count(*) AS row_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'erp_cust_az12' AS relation_name, count(*) AS row_count FROM silver_demographics
UNION ALL
SELECT 'silver' AS layer, 'erp_loc_a101' AS relation_name, count(*) AS row_count FROM silver_locations
UNION ALL
SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS relation_name, count(*) AS row_count FROM silver_categories
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS relation_name, count(*) AS row_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS relation_name, count(*) AS row_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS relation_name, count(*) AS row_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS relation_name, count(*) AS row_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS relation_name, count(*) AS row_count FROM report_products
