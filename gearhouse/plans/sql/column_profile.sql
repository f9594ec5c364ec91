SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_id' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(cst_id) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_key' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_key) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_firstname) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_lastname) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_marital_status) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_gndr) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(cst_create_date) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_id' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(prd_id) AS BIGINT) AS null_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_key' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(prd_key) AS BIGINT) AS null_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(prd_nm) AS BIGINT) AS null_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(prd_cost) AS BIGINT) AS null_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_line' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(prd_line) AS BIGINT) AS null_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'timestamp_ntz' AS data_type, CAST(count(*) - count(prd_start_dt) AS BIGINT) AS null_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'timestamp_ntz' AS data_type, CAST(count(*) - count(prd_end_dt) AS BIGINT) AS null_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(sls_ord_num) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(sls_prd_key) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(sls_cust_id) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_order_dt) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_ship_dt) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_due_dt) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_sales) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_quantity) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, 'sls_price' AS column_name, CAST(9 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_price) AS BIGINT) AS null_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, 'cid' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cid) AS BIGINT) AS null_count FROM erp_cust_az12
UNION ALL
SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, 'bdate' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(bdate) AS BIGINT) AS null_count FROM erp_cust_az12
UNION ALL
SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, 'gen' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(gen) AS BIGINT) AS null_count FROM erp_cust_az12
UNION ALL
SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, 'cid' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cid) AS BIGINT) AS null_count FROM erp_loc_a101
UNION ALL
SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, 'cntry' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cntry) AS BIGINT) AS null_count FROM erp_loc_a101
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(id) AS BIGINT) AS null_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cat) AS BIGINT) AS null_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(subcat) AS BIGINT) AS null_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(maintenance) AS BIGINT) AS null_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'cst_id' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(cst_id) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'cst_key' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_key) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_firstname) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_lastname) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_marital_status) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cst_gndr) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(cst_create_date) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, 'dwh_create_date' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'timestamp_ntz' AS data_type, CAST(0 * count(*) AS BIGINT) AS null_count FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_id' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(prd_id) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'cat_id' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cat_id) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_key' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(prd_key) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(prd_nm) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(prd_cost) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_line' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(prd_line) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(prd_start_dt) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(prd_end_dt) AS BIGINT) AS null_count FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(sls_ord_num) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(sls_prd_key) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(sls_cust_id) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(sls_order_dt) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(sls_ship_dt) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(sls_due_dt) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_sales) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_quantity) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'sls_price' AS column_name, CAST(9 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sls_price) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'crm_sales_details' AS table_name, 'dwh_create_date' AS column_name, CAST(10 AS INTEGER) AS ordinal_position, 'timestamp_ntz' AS data_type, CAST(0 * count(*) AS BIGINT) AS null_count FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'erp_cust_az12' AS table_name, 'cid' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cid) AS BIGINT) AS null_count FROM silver_demographics
UNION ALL
SELECT 'silver' AS layer, 'erp_cust_az12' AS table_name, 'bdate' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(bdate) AS BIGINT) AS null_count FROM silver_demographics
UNION ALL
SELECT 'silver' AS layer, 'erp_cust_az12' AS table_name, 'gen' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(gen) AS BIGINT) AS null_count FROM silver_demographics
UNION ALL
SELECT 'silver' AS layer, 'erp_cust_az12' AS table_name, 'dwh_create_date' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'timestamp_ntz' AS data_type, CAST(0 * count(*) AS BIGINT) AS null_count FROM silver_demographics
UNION ALL
SELECT 'silver' AS layer, 'erp_loc_a101' AS table_name, 'cid' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cid) AS BIGINT) AS null_count FROM silver_locations
UNION ALL
SELECT 'silver' AS layer, 'erp_loc_a101' AS table_name, 'cntry' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cntry) AS BIGINT) AS null_count FROM silver_locations
UNION ALL
SELECT 'silver' AS layer, 'erp_loc_a101' AS table_name, 'dwh_create_date' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'timestamp_ntz' AS data_type, CAST(0 * count(*) AS BIGINT) AS null_count FROM silver_locations
UNION ALL
SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(id) AS BIGINT) AS null_count FROM silver_categories
UNION ALL
SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(cat) AS BIGINT) AS null_count FROM silver_categories
UNION ALL
SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(subcat) AS BIGINT) AS null_count FROM silver_categories
UNION ALL
SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(maintenance) AS BIGINT) AS null_count FROM silver_categories
UNION ALL
SELECT 'silver' AS layer, 'erp_px_cat_g1v2' AS table_name, 'dwh_create_date' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'timestamp_ntz' AS data_type, CAST(0 * count(*) AS BIGINT) AS null_count FROM silver_categories
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'customer_key' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(customer_key) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(customer_id) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'customer_number' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(customer_number) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'first_name' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(first_name) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'last_name' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(last_name) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'country' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(country) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'marital_status' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(marital_status) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'gender' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(gender) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'birthdate' AS column_name, CAST(9 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(birthdate) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, 'create_date' AS column_name, CAST(10 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(create_date) AS BIGINT) AS null_count FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'product_key' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(product_key) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'product_id' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(product_id) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'product_number' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(product_number) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'product_name' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(product_name) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'category_id' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(category_id) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'category' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(category) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'subcategory' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(subcategory) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'maintenance' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(maintenance) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'cost' AS column_name, CAST(9 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(cost) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'line' AS column_name, CAST(10 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(line) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, 'start_date' AS column_name, CAST(11 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(start_date) AS BIGINT) AS null_count FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'order_number' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(order_number) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'product_key' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(product_key) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'customer_key' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(customer_key) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'order_date' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(order_date) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'shipping_date' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(shipping_date) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'due_date' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(due_date) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'sales_amount' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sales_amount) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'quantity' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(quantity) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, 'price' AS column_name, CAST(9 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(price) AS BIGINT) AS null_count FROM fact_sales
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'customer_key' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(customer_key) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'customer_number' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(customer_number) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'customer_name' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(customer_name) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'age' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(age) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'age_groups' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(age_groups) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'customer_segments' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(customer_segments) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'recency' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(recency) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'total_orders' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_orders) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'total_sales' AS column_name, CAST(9 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_sales) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'total_quantity' AS column_name, CAST(10 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_quantity) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'total_products' AS column_name, CAST(11 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_products) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'last_order_date' AS column_name, CAST(12 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(last_order_date) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'lifespan' AS column_name, CAST(13 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(lifespan) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'avg_order_value' AS column_name, CAST(14 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(avg_order_value) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_customers' AS table_name, 'avg_monthly_spend' AS column_name, CAST(15 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(avg_monthly_spend) AS BIGINT) AS null_count FROM report_customers
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'product_key' AS column_name, CAST(1 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(product_key) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'product_name' AS column_name, CAST(2 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(product_name) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'category' AS column_name, CAST(3 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(category) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'subcategory' AS column_name, CAST(4 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(subcategory) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'product_segments' AS column_name, CAST(5 AS INTEGER) AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(product_segments) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'total_orders' AS column_name, CAST(6 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_orders) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'total_sales' AS column_name, CAST(7 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_sales) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'total_profit' AS column_name, CAST(8 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_profit) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'total_quantity' AS column_name, CAST(9 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_quantity) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'total_customers' AS column_name, CAST(10 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(total_customers) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'avg_selling_price' AS column_name, CAST(11 AS INTEGER) AS ordinal_position, 'double' AS data_type, CAST(count(*) - count(avg_selling_price) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'last_order_date' AS column_name, CAST(12 AS INTEGER) AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(last_order_date) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'product_lifespan' AS column_name, CAST(13 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(product_lifespan) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'recency' AS column_name, CAST(14 AS INTEGER) AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(recency) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'avg_order_revenue' AS column_name, CAST(15 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(avg_order_revenue) AS BIGINT) AS null_count FROM report_products
UNION ALL
SELECT 'gold' AS layer, 'report_products' AS table_name, 'avg_monthly_revenue' AS column_name, CAST(16 AS INTEGER) AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(avg_monthly_revenue) AS BIGINT) AS null_count FROM report_products
