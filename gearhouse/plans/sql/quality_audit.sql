SELECT 'check_customer_id' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT cst_id, count(*) AS duplicate_count FROM silver_customers
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
) check_customer_id_rows
UNION ALL
SELECT 'check_customer_key_spaces' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT cst_key FROM silver_customers WHERE cst_key <> trim(cst_key, ' ')
) check_customer_key_spaces_rows
UNION ALL
SELECT 'profile_marital_status' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT cst_marital_status FROM silver_customers
) profile_marital_status_rows
UNION ALL
SELECT 'check_product_id' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT prd_id, count(*) AS duplicate_count FROM silver_products
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
) check_product_id_rows
UNION ALL
SELECT 'check_product_name_spaces' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm, ' ')
) check_product_name_spaces_rows
UNION ALL
SELECT 'check_product_cost' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL
) check_product_cost_rows
UNION ALL
SELECT 'profile_product_line' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT prd_line FROM silver_products
) profile_product_line_rows
UNION ALL
SELECT 'check_product_dates' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt
) check_product_dates_rows
UNION ALL
SELECT 'check_raw_due_dates' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT nullif(sls_due_dt, 0) AS sls_due_dt
FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
) check_raw_due_dates_rows
UNION ALL
SELECT 'check_sales_dates' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
) check_sales_dates_rows
UNION ALL
SELECT 'check_sales_amounts' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT DISTINCT sls_sales, sls_quantity, sls_price
FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
ORDER BY sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST
) check_sales_amounts_rows
UNION ALL
SELECT 'check_birthdates' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
) check_birthdates_rows
UNION ALL
SELECT 'profile_gender' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT gen FROM silver_demographics
) profile_gender_rows
UNION ALL
SELECT 'profile_country' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry ASC NULLS FIRST
) profile_country_rows
UNION ALL
SELECT 'check_category_spaces' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT * FROM silver_categories
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
) check_category_spaces_rows
UNION ALL
SELECT 'profile_maintenance' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT maintenance FROM silver_categories
) profile_maintenance_rows
UNION ALL
SELECT 'check_customer_surrogate' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers
WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
) check_customer_surrogate_rows
UNION ALL
SELECT 'check_product_surrogate' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT product_key, count(*) AS duplicate_count FROM dim_products
WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
) check_product_surrogate_rows
UNION ALL
SELECT 'check_orphan_sales' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT f.*,
       f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL) AS missing_customer,
       f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL) AS missing_product
FROM fact_sales f
WHERE f.customer_key IS NULL OR f.product_key IS NULL
   OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
   OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
) check_orphan_sales_rows
UNION ALL
SELECT 'check_customer_id_repeats' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT customer_id, count(*) AS duplicate_count FROM dim_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
) check_customer_id_repeats_rows
UNION ALL
SELECT 'check_product_number_repeats' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed
FROM (
SELECT upper(rtrim(product_number, ' ')) AS product_number, count(*) AS duplicate_count FROM dim_products
WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
) check_product_number_repeats_rows
